"""Jobs that geolocate every request in the log. Duplicate rows are preserved unless noted otherwise."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.geo import has_coordinates
from ipatlas.functions.ipv4 import cidr_text, with_ip_num
from ipatlas.functions.utc import on_utc_days, utc_day
from ipatlas.operators.as_of import answer_as_of, prune_snapshots
from ipatlas.operators.locate import ANSWER_COLUMNS, BlockIndex, Locator
from ipatlas.operators.ranges import MatchRule
from ipatlas.session import run_in_parallel
from ipatlas.sources.daily import replace_days
from ipatlas.sources.tables import Tables
from ipatlas.storage import new_folder_path


def locate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's continent, country, subdivision and city using the first matching current block.

    ``lookup_status`` distinguishes a failed lookup from a place with no names. The four name columns are
    ``not found`` for ``invalid_ip``, ``no_block`` and ``no_geoname``, null for ``no_location``, and hold the
    place's names for ``found``.
    """
    tables = Tables(spark, data_dir)
    return tables.locator().locate(tables.requests.select("request_id", "ip"))


def locate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each request against the snapshots in effect at its timestamp. Other snapshots are pruned."""
    tables = Tables(spark, data_dir)
    blocks, places = prune_snapshots(
        tables.requests, "ts", tables.blocks, tables.places
    )
    located = answer_as_of(tables.requests, "ts", blocks, places)
    return located.select(
        "request_id", "ts", "blocks_date", "places_date", *ANSWER_COLUMNS
    )


def locate_longest_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each request by longest-prefix match; ``differs`` is true if first-match picks another block."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks.current
    first_match_index, longest_prefix_index, place_index = run_in_parallel(
        spark,
        lambda: BlockIndex.build(blocks, columns=()),
        lambda: BlockIndex.build(blocks, rule=MatchRule.LONGEST_PREFIX),
        lambda: tables.place_index(*NAME_COLUMNS),
    )
    requests = first_match_index.attach(with_ip_num(tables.requests)).withColumnRenamed(
        "block_ord", "first_ord"
    )
    located = Locator(longest_prefix_index, place_index).answer(requests)
    return located.selectExpr(
        "request_id",
        "block_ord",
        *ANSWER_COLUMNS,
        "block_ord IS DISTINCT FROM first_ord AS differs",
    )


def locate_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's matched block with its network, accuracy radius and coordinates (null if invalid)."""
    tables = Tables(spark, data_dir)
    columns = ("network", "latitude", "longitude", "accuracy_radius")
    blocks = tables.blocks.current.withColumns(
        {
            name: F.when(has_coordinates(), F.col(name))
            for name in ("latitude", "longitude")
        }
    )
    located = BlockIndex.build(blocks, columns).attach(with_ip_num(tables.requests))
    return located.select("request_id", "block_ord", *columns)


def locate_with_country_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's continent and country, falling back to the block's registered country."""
    tables = Tables(spark, data_dir)
    registered_prefix = "registered_country_"
    name_columns = ("continent_name", "country_name")
    block_index, place_index = run_in_parallel(
        spark,
        lambda: tables.block_index("geoname_id", f"{registered_prefix}geoname_id"),
        lambda: tables.place_index(*name_columns),
    )

    def resolve_country(ranges: DataFrame) -> DataFrame:
        joined = place_index.attach(
            place_index.attach(ranges), prefix=registered_prefix
        )
        source_sql = f"""CASE WHEN country_name IS NOT NULL THEN 'block'
                          WHEN {registered_prefix}country_name IS NOT NULL THEN 'registered' END AS source"""
        name_exprs = (
            f"CASE source WHEN 'block' THEN {name} WHEN 'registered' THEN {registered_prefix}{name} END AS {name}"
            for name in name_columns
        )
        return joined.selectExpr("*", source_sql).selectExpr(
            *ranges.columns, *name_exprs, "source"
        )

    located = block_index.enriched(resolve_country).attach(with_ip_num(tables.requests))
    return located.selectExpr(
        "request_id", *name_columns, "coalesce(source, 'none') AS source"
    )


def export_masked_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Write a masked, geolocated log for analysts, partitioned by UTC day, and return the full export.

    Requests are deduplicated, addresses are masked to their /24, and visitor IDs are dropped. Only the
    partitions being written (all days, or the given ``days``) are overwritten.
    """
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_folder_path(spark, "masked-traffic")
    requests = (
        tables.requests
        if days is None
        else tables.requests.filter(on_utc_days("ts", days))
    )
    requests = with_ip_num(requests).select(
        "request_id", utc_day("ts").alias("day"), "ip_num"
    )
    located = (
        tables.locator()
        .answer(requests.distinct())
        .withColumn("masked_network", cidr_text("ip_num", 24))
    )
    masked = located.select(
        "request_id",
        "day",
        "masked_network",
        "country_name",
        "city_name",
        "lookup_status",
    )
    return replace_days(masked, output_path)
