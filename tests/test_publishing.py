"""Test that readers see consistent dated folders and stored releases, even if a writer fails partway through."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from ipatlas import MissingInput, ReleaseStore, plans
from ipatlas.plans.definitions import load_sql_definitions
from ipatlas.session import run_in_parallel
from ipatlas.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df, run_sql, write_tables

DAY, NEXT_DAY, LAST_DAY = (dt.date(2024, 1, day) for day in (2, 3, 4))
LATE_FAILURE_SQL = "IF(id = 999, raise_error('made-up failure'), id) AS id"


def make_snapshots(spark, *days: dt.date, country: str = ""):
    base_rows = [
        {
            "snapshot_date": day,
            "geoname_id": 1,
            "block_ord": day.day,
            "loc_ord": day.day,
        }
        for day in days
    ]
    rows = [
        row
        | {"network": "1.0.0.0/8", "country_name": country or str(row["snapshot_date"])}
        for row in base_rows
    ]
    return make_df(spark, SCHEMAS["ip_blocks"], rows), make_df(
        spark, SCHEMAS["geo_places"], rows
    )


def lookup_country(spark, source) -> str:
    return (
        source.locator()
        .locate(make_df(spark, "ip STRING", [("1.2.3.4",)]))
        .first()
        .country_name
    )


def test_withdraw_rolls_back_to_previous_active_release(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    tables = make_snapshots(spark, DAY, NEXT_DAY, LAST_DAY)
    for day in (DAY, NEXT_DAY, LAST_DAY, LAST_DAY):
        store.publish(day, *tables)
    pinned_release = store.live()
    reader = ReleaseStore(spark, str(tmp_path))
    assert [release.day for release in reader.standing()] == [DAY, NEXT_DAY, LAST_DAY]

    assert store.withdraw(NEXT_DAY) and reader.live() == pinned_release
    assert store.withdraw(LAST_DAY) and lookup_country(spark, reader) == str(DAY)
    version = reader.version()
    assert not store.withdraw(LAST_DAY) and reader.version() == version
    assert (
        store.withdraw(DAY)
        and reader.live() is None
        and lookup_country(spark, pinned_release) == str(LAST_DAY)
    )
    with pytest.raises(MissingInput, match="no release is live"):
        reader.locator()


def test_publish_is_atomic(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    observed_countries = []
    store.publish(DAY, *make_snapshots(spark, DAY, country="old"))
    blocks_df, places_df = make_snapshots(spark, DAY, NEXT_DAY, country="new")
    failing_df = (
        spark.range(0, 1000, numPartitions=1)
        .selectExpr(LATE_FAILURE_SQL)
        .withColumn("snapshot_date", F.lit(DAY))
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(DAY, blocks_df, failing_df)
    with pytest.raises(MissingInput, match="'data' has no rows for 2024-01-03"):
        store.publish(
            NEXT_DAY, blocks_df, places_df.filter(F.col("snapshot_date") == DAY)
        )
    assert len(list(tmp_path.glob("releases/*"))) == store.version() == 1

    store.publish(
        DAY,
        blocks_df,
        places_df,
        lambda _: observed_countries.append(
            lookup_country(spark, ReleaseStore(spark, str(tmp_path)))
        ),
    )
    assert [*observed_countries, lookup_country(spark, store)] == ["old", "old", "new"]


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path, monkeypatch):
    store, other_store, tables = *(
        ReleaseStore(spark, str(tmp_path)) for _ in range(2)
    ), make_snapshots(spark, DAY, NEXT_DAY)

    def claim_after_concurrent_publish(*args):
        monkeypatch.undo()
        other_store.publish(DAY, *tables)
        return store._claim(*args)

    monkeypatch.setattr(store, "_claim", claim_after_concurrent_publish)
    store.publish(NEXT_DAY, *tables)
    assert [release.day for release in other_store.standing()] == [DAY, NEXT_DAY]
    run_in_parallel(
        spark, partial(store.withdraw, DAY), partial(other_store.withdraw, NEXT_DAY)
    )
    assert store.live() is None and store.version() == 4


@pytest.mark.parametrize(
    "place_days", [[], [NEXT_DAY]], ids=["never-live", "nothing-to-go-back-to"]
)
def test_publish_and_roll_back_without_previous_release(spark, tmp_path, place_days):
    blocks = collect_rows(make_snapshots(spark, DAY, NEXT_DAY)[0])
    places = collect_rows(make_snapshots(spark, *place_days)[1])
    data_dir = write_tables(
        tmp_path, ip_blocks=blocks, geo_places=places, lookup_requests=[]
    )
    expected = run_sql(data_dir, load_sql_definitions()["publish_and_roll_back"])
    assert_same_rows(plans.publish_and_roll_back(spark, data_dir), expected)
    assert expected["live_date"].null_count == 2


def test_publish_and_roll_back_does_not_broadcast_blocks_or_places(
    spark, tmp_path, monkeypatch
):
    blocks_df, places_df = make_snapshots(spark, DAY, NEXT_DAY)
    requests = [{"ip": ip} for ip in ("1.0.0.1", "1.0.0.1", "2.0.0.1", None)]
    data_dir = write_tables(
        tmp_path,
        ip_blocks=collect_rows(blocks_df),
        geo_places=collect_rows(places_df),
        lookup_requests=requests,
    )
    original_hint = type(blocks_df).hint
    broadcast_columns = set()

    def spy_hint(df, name, *parameters):
        broadcast_columns.update(df.columns if name == "broadcast" else ())
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(type(blocks_df), "hint", spy_hint)
    result_df = plans.publish_and_roll_back(spark, data_dir)
    assert collect_rows(result_df.select("found_requests")) == [(2,)] * 4
    assert broadcast_columns == {"_zone", "_bits"}
