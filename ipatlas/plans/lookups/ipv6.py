"""Geolocate IPv6 requests using the IPv6 blocks file included in a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipatlas.functions.csv_fields import strict_cast
from ipatlas.functions.ipv6 import expand_ipv6
from ipatlas.operators.locate_ipv6 import geolocate_ipv6
from ipatlas.operators.snapshots import collect_distinct_dates
from ipatlas.session import create_empty_df
from ipatlas.sources.archives import Release
from ipatlas.sources.datasets import IPV6_BLOCKS_PATTERN, PLACES
from ipatlas.sources.tables import Tables

_FILE_ORDER_SQL = "struct(archive_id, member, line_no)"


def locate_ipv6_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate every IPv6 request against the latest usable release. Duplicate rows are preserved."""
    tables = Tables(spark, data_dir)
    requests = tables.requests.select("request_id", "ip").filter(
        expand_ipv6("ip").isNotNull()
    )
    return geolocate_ipv6(requests, *load_latest_ipv6_tables(tables.archives)).drop(
        "ip"
    )


def load_latest_ipv6_tables(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the IPv6 blocks and places from the latest usable release, or empty DataFrames if there is none."""
    for release_date in reversed(collect_distinct_dates(archives, "release_date")):
        release = Release.unpack(
            archives, release_date, [IPV6_BLOCKS_PATTERN, PLACES.member]
        )
        if release.is_usable:
            blocks = release.records(
                IPV6_BLOCKS_PATTERN,
                ["network", "geoname_id"],
                [f"{_FILE_ORDER_SQL} AS block_ord"],
            )
            places = release.records(
                PLACES.member, list(PLACES.columns), [f"{_FILE_ORDER_SQL} AS loc_ord"]
            )
            blocks = blocks.withColumn(
                "geoname_id", strict_cast("geoname_id", "bigint")
            )
            return blocks, PLACES.clean(places, ["loc_ord"])
    schemas = (
        "block_ord BIGINT, network STRING, geoname_id BIGINT",
        f"loc_ord BIGINT, {PLACES.schema}",
    )
    blocks, places = (
        create_empty_df(archives.sparkSession, schema) for schema in schemas
    )
    return blocks, places
