"""Test reconciliation and independent loading of the served tables, and request log retention."""

from __future__ import annotations

import datetime as dt
import threading
from collections import defaultdict, deque
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ipatlas import BLOCKS, PLACES, Tables, plans
from ipatlas.plans.quality.reconciling import reconcile
from ipatlas.plans.traffic.retention import RetainedLog
from ipatlas.sources.tables import SCHEMAS
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df, read_table, write_tables

DAY = dt.date(2024, 1, 2)


def match_records_to_rows(
    records: list[dict], rows: list[dict], key_columns
) -> tuple[list[tuple], list[dict], list[dict]]:
    rows_by_key = defaultdict(deque)
    matched_pairs = []
    unmatched_records = []
    for row in sorted(rows, key=lambda row: row["served_ord"]):
        rows_by_key[tuple(row[name] for name in key_columns)].append(row)
    for record in records:
        if candidates := rows_by_key[tuple(record[name] for name in key_columns)]:
            matched_pairs.append((record, candidates.popleft()))
        else:
            unmatched_records.append(record)
    return (
        matched_pairs,
        unmatched_records,
        [row for unmatched_rows in rows_by_key.values() for row in unmatched_rows],
    )


def test_reconcile_served_tables_matches_reference(spark, sample_dir):
    folders = plain.group_landed_files(read_table(sample_dir, "landed_lines"))
    expected = []
    for dataset, served_table, key_column in (
        (BLOCKS, "served_blocks", "network"),
        (PLACES, "served_places", "geoname_id"),
    ):
        records = [
            {"at": (path, line_no)} | plain.cast_record(record, dataset.columns)
            for path, lines in folders[
                max(key for key in folders if key[0] == dataset.name)
            ].items()
            for line_no, record in plain.parse_csv_records(lines)
        ]
        exact_matches, records, rows = match_records_to_rows(
            records, read_table(sample_dir, served_table), dataset.columns
        )
        changed, missing, extra = match_records_to_rows(records, rows, [key_column])
        differences = [("missing", *record["at"], None, None) for record in missing]
        differences += [("extra", None, None, row["served_ord"], None) for row in extra]
        for record, row in changed:
            changed_columns = ",".join(
                sorted(name for name in dataset.columns if record[name] != row[name])
            )
            differences.append(
                ("changed", *record["at"], row["served_ord"], changed_columns)
            )
        for (_, previous_row), (record, row) in zip(exact_matches, exact_matches[1:]):
            if row["served_ord"] < previous_row["served_ord"]:
                differences.append(
                    ("out_of_order", *record["at"], row["served_ord"], None)
                )
        expected += [(dataset.table, *difference) for difference in differences]
    assert_same_rows(plans.reconcile_served_tables(spark, sample_dir), expected)


def test_reconcile_reports_each_difference_type(spark):
    path = "raw/ipv4/2024/01/02/a.csv"
    csv_lines = [
        "network,geoname_id,latitude,longitude",
        "a,1",
        "a,1",
        ",",
        "b,2,1.5",
        "",
        "c,3",
        "a,1",
    ]
    landed_lines = [(path, line_no, line) for line_no, line in enumerate(csv_lines, 1)]
    landed_lines += [
        (other_path, n, csv_lines[n - 1])
        for other_path in (f"{path}.tmp", "raw/ipv4/2024/01/03/a.csv")
        for n in (1, 2)
    ]
    served_rows = [
        (5, None, None),
        (10, "a", 1),
        (20, "a", 1),
        (30, "b", 0, 2.0),
        (40, "d", 4),
        (70_000, "a", 1),
    ]
    served_tables = {BLOCKS: make_df(spark, SCHEMAS["served_blocks"], served_rows)}
    assert_same_rows(
        reconcile(
            DAY, make_df(spark, SCHEMAS["landed_lines"], landed_lines), served_tables
        ).drop("served_table"),
        [
            ("out_of_order", path, 4, 5, None),
            ("changed", path, 5, 30, "geoname_id,latitude"),
            ("missing", path, 7, None, None),
            ("extra", None, None, 40, None),
        ],
    )


def test_interrupted_expiry_does_not_lose_or_double_count_requests(spark, tmp_path):
    def append_requests(day: int, num_requests: int) -> None:
        requests_df = spark.range(num_requests).selectExpr(
            "id AS request_id", "'1.2.3.4' AS ip", f"DATE '2024-01-0{day}' AS day"
        )
        requests_df.repartition(2).write.mode("append").partitionBy("day").parquet(
            log.log_folder
        )

    def delete_folder(folder: str, max_files: int | None = None) -> None:
        path = Path(urlparse(folder).path)
        for file in sorted(path.iterdir(), reverse=True)[:max_files]:
            file.unlink()
        path.rmdir()

    log = RetainedLog(spark, str(tmp_path / "retained"))
    locator = Tables(
        spark, write_tables(tmp_path / "tables", ip_blocks=[], geo_places=[])
    ).locator()
    for day in (1, 2, 3):
        append_requests(day, 10 * day)
    retained_file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(log.log_folder).glob("day=2024-01-03/*")
    }
    with pytest.raises(OSError):
        log.expire(
            dt.date(2024, 1, 3),
            1,
            locator,
            lambda folder: delete_folder(folder, max_files=1),
        )
    append_requests(1, 5)
    for _ in range(2):
        log.expire(dt.date(2024, 1, 3), 1, locator, delete_folder)

    expected_counts = {1: (15, 0), 2: (20, 0), 3: (0, 30)}
    assert_same_rows(
        log.summary(locator),
        [
            (dt.date(2024, 1, day), "not found", *expected_counts[day])
            for day in expected_counts
        ],
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(log.log_folder).glob("*/*")
    } == retained_file_mtimes
