"""Per-visitor tables maintained incrementally from a request stream.

A batch's visitors are scattered across the stored keys, so looking them up would require a full table scan. Instead,
each batch writes its own top-ranked row per key, and the table resolves conflicts on read or during compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.operators.locate import Locator
from ipatlas.sources.datasets import PLACES
from ipatlas.sources.versioned import UpsertTable
from ipatlas.streaming.job import LocatingJob
from ipatlas.streaming.live import LiveLocator


class LastLocations(LocatingJob):
    """Tracks each visitor's last known location. Late rows and failed lookups never overwrite a newer location."""

    def __init__(self, spark: SparkSession, folder: str, locator: LiveLocator):
        super().__init__(spark, folder, locator)
        schema = f"visitor_id BIGINT, request_id BIGINT, ts TIMESTAMP, {PLACES.schema}"
        self.table = UpsertTable(
            spark,
            f"{folder}/locations",
            schema,
            ["visitor_id"],
            winner="struct(ts, request_id)",
        )

    def update(self, batch: DataFrame, batch_id: int, locator: Locator) -> None:
        located_df = locator.found(with_ip_num(batch.filter("visitor_id IS NOT NULL")))
        location_struct = (
            f"struct(ts, request_id, geoname_id, {', '.join(NAME_COLUMNS)})"
        )
        latest_df = located_df.groupBy("visitor_id").agg(
            F.expr(f"max({location_struct}) AS seen")
        )
        self.table.upsert(batch_id, latest_df.select("visitor_id", "seen.*"))


class NewCountryAlerts(LocatingJob):
    """Raises an alert on a visitor's first request from each country other than their initial one.

    The table stores the earliest request per visitor and country, so it serves as both the state and the source of
    alerts. A late row can reorder a visitor's countries, which corrects or retracts earlier alerts.
    """

    def __init__(self, spark: SparkSession, folder: str, locator: LiveLocator):
        super().__init__(spark, folder, locator)
        schema = (
            "visitor_id BIGINT, country_name STRING, request_id BIGINT, ts TIMESTAMP"
        )
        earliest = "struct(~unix_micros(ts), ~request_id)"
        self.table = UpsertTable(
            spark,
            f"{folder}/sightings",
            schema,
            ["visitor_id", "country_name"],
            winner=earliest,
        )

    def update(self, batch: DataFrame, batch_id: int, locator: Locator) -> None:
        located_df = locator.found_in_country(
            with_ip_num(batch.filter("visitor_id IS NOT NULL"))
        )
        first_seen_df = located_df.groupBy(*self.table.key).agg(
            F.expr("min(struct(ts, request_id)) AS seen")
        )
        self.table.upsert(batch_id, first_seen_df.select(*self.table.key, "seen.*"))

    def result(self) -> DataFrame:
        """Return the alerts, with ``known_countries`` counting the countries the visitor was previously seen in."""
        known_countries_sql = "row_number() OVER (PARTITION BY visitor_id ORDER BY ts, request_id) - 1 AS known_countries"
        return (
            self.table.read()
            .selectExpr("*", known_countries_sql)
            .filter("known_countries > 0")
        )
