"""Tests for duplicate repair, partitioned reads and patching of database tables."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from itertools import product

import duckdb
import pytest

from ipatlas import Database
from ipatlas.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

DAYS = [dt.date(2024, 1, day) for day in range(1, 6)]
LARGE_ID = 9_000_000_000_000


@pytest.fixture
def database() -> Database:
    return Database.embedded()


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in df.selectExpr("spark_partition_id() AS slice")
        .groupBy("slice")
        .count()
        .collect()
    ]


def places(spark, cities: dict[int | None, str | None]):
    rows = [
        {"loc_ord": n, "geoname_id": key, "city_name": city}
        for n, (key, city) in enumerate(cities.items())
    ]
    return make_df(spark, SCHEMAS["geo_places"], rows)


@pytest.mark.parametrize(
    "key",
    [
        {"n": f"IF(id < 790, id, id * {LARGE_ID})"},
        {
            "n": "CASE id WHEN 0 THEN -9223372036854775808L WHEN 1 THEN 9223372036854775807L ELSE id * id END"
        },
        {"archive": f"{LARGE_ID} + IF(id < 600, 0, id % 7)", "line": "id"},
    ],
    ids=["outliers", "extremes", "one-large-archive"],
)
def test_scan_partitions_skewed_keys_evenly(spark, database, key):
    df = spark.range(800).selectExpr(*(f"{sql} AS {name}" for name, sql in key.items()))
    database.replace(df, "things", list(key))
    scan_df = database.scan(spark, "things", list(key))
    assert get_partition_sizes(scan_df) == [100] * 8
    assert_same_rows(scan_df, df)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_table_scan_avoids_empty_partitions_and_includes_appended_rows(
    spark, database, size
):
    database.replace(spark.range(size), "things", "id")
    scan_df = database.scan(spark, "things", "id")
    assert get_partition_sizes(scan_df) == [
        1
    ] * size and scan_df.rdd.getNumPartitions() == max(size, 1)
    spark.range(-9, 10, 18).write.jdbc(database.url, "things", "append")
    assert scan_df.count() == size + 2


@pytest.mark.parametrize(
    "key", [["id"], ["part", "id"]], ids=["one-column", "two-columns"]
)
@pytest.mark.parametrize(
    "task", ["id BETWEEN 300 AND 399", "id % 10 = 3"], ids=["a-range", "scattered"]
)
def test_replace_rewrites_only_rows_duplicated_by_task_retry(
    spark, database, monkeypatch, caplog, key, task
):
    def write_with_task_retry(self, batch_df, table, mode):
        original_write(self, batch_df, table, mode)
        if mode == "append":
            write_counts.append(batch_df.count())
            # Simulate a task retry during the first repair too, duplicating a single row.
            for retry_predicate in [task, "id = 303"][
                len(write_counts) - 1 : len(write_counts)
            ]:
                original_write(self, df.filter(retry_predicate), table, mode)

    df = spark.range(1000).selectExpr("'x' AS name", "id", "id DIV 250 AS part")
    original_write = Database._write
    write_counts = []
    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    with caplog.at_level(logging.WARNING):
        database.replace(df, "things", key)
    assert write_counts == [1000, 100, 1] and "holds 100 rows twice" in caplog.text
    assert_same_rows(database.scan(spark, "things", key), df)
    assert not database.columns(spark, "things_staged_doubled")


def test_replace_rejects_duplicate_keys_in_input(spark, database):
    with pytest.raises(ValueError, match="id is no key"):
        database.replace(spark.range(5).union(spark.range(1)), "things", "id")
    assert database.version(spark, "things") is None
