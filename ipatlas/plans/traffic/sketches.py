"""Approximate aggregations using mergeable sketches, whose size does not grow with traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import (
    cidr_text,
    network_start,
    filter_valid_addresses,
    with_ip_num,
)
from ipatlas.functions.utc import utc_day
from ipatlas.sources.daily import replace_days
from ipatlas.sources.tables import Tables
from ipatlas.storage import new_folder_path

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_BITS = 14
_DAYS_PER_WEEK = 7
# This many counters bounds the estimation error at about 0.02% of the day's requests.
_MAX_TRACKED_NETWORKS = 10_000
_MIN_REPORTED_SHARE = 0.0015


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each country's distinct addresses per UTC day and per trailing week.

    All estimates come from HyperLogLog sketches, stored per country and day in ``<output_dir>/sketches``. Only
    the days present in the log are overwritten, so the log does not need to cover a full week.
    """
    tables = Tables(spark, data_dir)
    sketch_dir = f"{output_dir or new_folder_path(spark, 'addresses')}/sketches"
    sketches = (
        tables.locator(["country_name"])
        .found_in_country(with_ip_num(tables.requests))
        .groupBy("country_name", utc_day("ts").alias("day"))
        .agg(F.hll_sketch_agg("ip_num", _HLL_BITS).alias("sketch"))
    )
    return estimate_distinct_addresses(replace_days(sketches, sketch_dir))


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate ``day_addresses`` and ``week_addresses`` from one ``sketch`` per ``country_name`` and ``day``."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS age")
        .groupBy("country_name", F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_addresses"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week"),
        )
        .filter("day_addresses IS NOT NULL")
        .selectExpr(
            "country_name",
            "day",
            "day_addresses",
            "greatest(week, day_addresses) AS week_addresses",
        )
    )


def approx_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each UTC day's busiest /24 networks in a single pass, using one frequent-items sketch per day.

    Every network with at least 0.2% of the day's valid requests is reported, and none with less than 0.1%.
    """
    top_k_expr = f"approx_top_k(start, {int(2 / _MIN_REPORTED_SHARE)}, {_MAX_TRACKED_NETWORKS}) AS top"
    return (
        filter_valid_addresses(Tables(spark, data_dir).requests)
        .withColumn("start", network_start("ip_num", 24))
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.expr("count(*) AS day_requests"), F.expr(top_k_expr))
        .selectExpr("day", "day_requests", "inline(top)")
        .filter(f"count >= day_requests * {_MIN_REPORTED_SHARE}")
        .select(
            "day",
            cidr_text("item", 24).alias("network"),
            F.expr("count AS estimated_requests"),
            "day_requests",
        )
    )
