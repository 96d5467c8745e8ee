"""Schemas and readers for the service's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.operators.locate import BlockIndex, Locator, PlaceIndex
from ipatlas.operators.snapshots import Snapshots
from ipatlas.session import run_in_parallel

SCHEMAS = {
    "release_archives": "archive_id BIGINT, release_date DATE, content BINARY",
    "landed_lines": "file_path STRING, line_no BIGINT, line STRING",
    "ip_blocks": (
        "block_ord BIGINT, snapshot_date DATE, network STRING, geoname_id BIGINT, "
        "registered_country_geoname_id BIGINT, is_anonymous_proxy INT, postal_code STRING, "
        "latitude DOUBLE, longitude DOUBLE, accuracy_radius INT"
    ),
    "geo_places": (
        "loc_ord BIGINT, snapshot_date DATE, geoname_id BIGINT, locale_code STRING, continent_code STRING, "
        "continent_name STRING, country_iso_code STRING, country_name STRING, subdivision_1_name STRING, "
        "city_name STRING, utc_offset_minutes INT"
    ),
    "lookup_requests": "request_id BIGINT, ts TIMESTAMP, logged_at TIMESTAMP, visitor_id BIGINT, ip STRING",
    "reply_bodies": "reply_id BIGINT, body STRING",
    "served_blocks": "served_ord BIGINT, network STRING, geoname_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "served_places": (
        "served_ord BIGINT, geoname_id BIGINT, continent_name STRING, country_name STRING, "
        "subdivision_1_name STRING, city_name STRING"
    ),
}


class Tables:
    """Loads each table lazily with its declared schema. A table may be a single file or a partitioned folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("lookup_requests")

    @cached_property
    def archives(self) -> DataFrame:
        return self.read("release_archives")

    @cached_property
    def landed_lines(self) -> DataFrame:
        return self.read("landed_lines")

    @cached_property
    def blocks(self) -> Snapshots:
        return Snapshots(self.read("ip_blocks"))

    @cached_property
    def places(self) -> Snapshots:
        return Snapshots(self.read("geo_places"))

    def block_index(self, *columns: str) -> BlockIndex:
        """Build an index of the current blocks snapshot that includes the given columns."""
        return BlockIndex.build(self.blocks.current, columns)

    def place_index(self, *columns: str) -> PlaceIndex:
        """Build an index of the current places snapshot that includes the given columns."""
        return PlaceIndex.build(self.places.current, columns)

    def locator(
        self,
        place_columns: Sequence[str] = NAME_COLUMNS,
        block_columns: Sequence[str] = (),
    ) -> Locator:
        """Build a locator from the current blocks and places snapshots."""
        jobs = (
            lambda: self.block_index("geoname_id", *block_columns),
            lambda: self.place_index(*place_columns),
        )
        return Locator(*run_in_parallel(self.spark, *jobs))
