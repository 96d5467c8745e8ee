"""Persistent tables that merge snapshots incrementally, one day at a time, instead of storing full daily copies.

Each snapshot is merged into the table state from before its date. Rerunning the latest day is therefore
idempotent, and merging a corrected snapshot for that day replaces the faulty one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.ipv4 import cidr_text
from ipatlas.operators.locate import deduplicate_places
from ipatlas.operators.ranges import deduplicate_networks
from ipatlas.operators.snapshots import Snapshots, date_literal_sql
from ipatlas.plans.history.differences import TRACKED_COLUMNS
from ipatlas.sources.datasets import PLACES
from ipatlas.sources.tables import Tables
from ipatlas.sources.versioned import AppendTable, UpsertTable
from ipatlas.storage import new_folder_path


class NetworkHistory:
    """SCD Type 2 history of each network's geoname id and coordinates. Each merge writes only the changed rows."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "network STRING, valid_from DATE, valid_to DATE, geoname_id BIGINT, latitude DOUBLE, longitude DOUBLE"
        self.table = UpsertTable(spark, folder, schema, key=["network", "valid_from"])

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, day: dt.date, blocks: DataFrame) -> None:
        """Close the versions that this snapshot changes or removes, and insert its new versions."""
        tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
        date_sql = date_literal_sql(day)
        open_versions = self.table.read(before=_date_to_step(day)).filter(
            "valid_to IS NULL"
        )
        incoming = deduplicate_networks(blocks, TRACKED_COLUMNS).withColumn(
            "network", cidr_text("range_start", "prefix_len")
        )
        closed_row = f"valid_from, {date_sql}, old"
        new_row = f"{date_sql}, NULL, new"
        changes = (
            open_versions.selectExpr(
                "network", "valid_from", f"{tracked_struct} AS old"
            )
            .join(
                incoming.selectExpr("network", f"{tracked_struct} AS new"),
                "network",
                "full",
            )
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                "network",
                f"stack(2, {closed_row}, {new_row}) AS (valid_from, valid_to, version)",
            )
            .filter("version IS NOT NULL")
            .select("network", "valid_from", "valid_to", "version.*")
        )
        self.table.upsert(_date_to_step(day), changes)


class PlaceRegistry:
    """One row per geoname id ever seen. Nearly every row changes daily, so each merge rewrites the full table."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{PLACES.schema}, first_seen DATE, last_seen DATE, renames INT, retired BOOLEAN"
        self.table = AppendTable(spark, folder, schema)

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read_steps(self.table.steps(before)[-1:])

    def merge(self, day: dt.date, places: DataFrame) -> None:
        """Upsert this snapshot's names, and mark ids missing from it as retired."""
        if any(step > _date_to_step(day) for step in self.table.steps()):
            raise ValueError(f"a snapshot later than {day} has already been merged")
        names_struct = f"struct({', '.join(NAME_COLUMNS)})"
        date_sql = date_literal_sql(day)
        existing = self.read(before=_date_to_step(day)).selectExpr(
            f"* EXCEPT ({', '.join(NAME_COLUMNS)})", f"{names_struct} AS old"
        )
        merged = existing.join(
            deduplicate_places(places).selectExpr(
                "geoname_id", f"{names_struct} AS new"
            ),
            "geoname_id",
            "full",
        )
        self.table.write(
            _date_to_step(day),
            merged.selectExpr(
                "geoname_id",
                *(f"coalesce(new, old).{name} AS {name}" for name in NAME_COLUMNS),
                f"coalesce(first_seen, {date_sql}) AS first_seen",
                f"IF(new IS NULL, last_seen, {date_sql}) AS last_seen",
                "coalesce(renames, 0) + IF(old != new, 1, 0) AS renames",
                "new IS NULL AS retired",
            ),
        )


def block_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the blocks snapshots into the network history table, and return its contents.

    ``valid_to`` is exclusive, and null for current versions.
    """
    history = NetworkHistory(
        spark, output_dir or new_folder_path(spark, "block-history")
    )
    return _merge_pending_snapshots(history, Tables(spark, data_dir).blocks)


def merge_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the places snapshots into a persistent registry, so ids still resolve after a release drops them."""
    registry = PlaceRegistry(
        spark, output_dir or new_folder_path(spark, "place-register")
    )
    return _merge_pending_snapshots(registry, Tables(spark, data_dir).places)


def _merge_pending_snapshots(
    target: NetworkHistory | PlaceRegistry, snapshots: Snapshots
) -> DataFrame:
    """Reprocess the most recently merged day, then merge every later snapshot."""
    latest_step = max(target.table.steps(), default=0)
    for day in snapshots.dates:
        if _date_to_step(day) >= latest_step:
            target.merge(day, snapshots.on(day))
    return target.read()


def _date_to_step(day: dt.date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day
