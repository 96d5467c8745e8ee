"""Traffic aggregated by block and by network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import (
    cidr_text,
    network_start,
    filter_valid_addresses,
    filter_valid_networks,
)
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint

_PREFIX_LENGTHS = (32, 24, 16, 8)


def block_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched ``requests``, distinct ``addresses`` and ``last_ts`` for every current block, even if unused."""
    tables = Tables(spark, data_dir)
    usage = (
        tables.block_index()
        .attach(_aggregate_by_address(tables.requests), distinct=True)
        .groupBy("block_ord")
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("count(*) AS addresses"),
            F.expr("max(last_ts) AS last_ts"),
        )
    )
    blocks = tables.blocks.current.select("block_ord", "network")
    return blocks.join(usage, "block_ord", "left").fillna(0, ["requests", "addresses"])


def unmatched_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the /24 networks with requests that match no block, for reporting coverage gaps.

    ``partly_covered`` is true if another address in the same /24 is covered by a block.
    """
    tables = Tables(spark, data_dir)
    unmatched = (
        tables.block_index()
        .attach(_aggregate_by_address(tables.requests), distinct=True)
        .filter("block_ord IS NULL")
        .groupBy(network_start("ip_num", 24).alias("start"))
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("count(*) AS addresses"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
        )
    )
    # Only prefixes longer than /24 can partially cover a /24; any other overlapping block would cover all of it.
    small_blocks = filter_valid_networks(tables.blocks.current).filter(
        "prefix_len > 24"
    )
    overlaps = small_blocks.select(
        network_start("range_start", 24).alias("start"), F.expr("true AS touched")
    ).distinct()
    return (
        unmatched.join(overlaps, "start", "left")
        .withColumn("network", cidr_text("start", 24))
        .selectExpr(
            "network",
            "requests",
            "addresses",
            "first_ts",
            "last_ts",
            "touched IS NOT NULL AS partly_covered",
        )
    )


def heavy_prefixes(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Find hierarchical heavy hitters: addresses and /24, /16 and /8 networks with at least 1/``one_in`` of requests.

    Only valid requests count. The threshold applies to ``residual_requests``, which excludes heavy hitters nested
    within a network, so their traffic alone does not flag the parent.
    """
    addresses = (
        filter_valid_addresses(Tables(spark, data_dir).requests)
        .groupBy("ip_num")
        .count()
    )
    counts = checkpoint(
        addresses.selectExpr(
            "ip_num AS start", "count AS requests", "count AS residual_requests"
        )
    )
    total = counts.selectExpr("coalesce(sum(requests), 0)").collect()[0][0]
    is_heavy = f"residual_requests * {one_in:d} >= {total}"

    heavy_hitters = []
    for prefix_len in _PREFIX_LENGTHS:
        if heavy_hitters:
            counts = counts.groupBy(
                network_start("start", prefix_len).alias("start")
            ).agg(
                F.expr("sum(requests) AS requests"),
                F.expr(
                    f"sum(IF({is_heavy}, 0, residual_requests)) AS residual_requests"
                ),
            )
        heavy_hitters.append(
            counts.filter(is_heavy).selectExpr("*", f"{prefix_len} AS prefix_len")
        )
    return reduce(lambda left, right: left.union(right), heavy_hitters).select(
        cidr_text("start", "prefix_len").alias("network"),
        "prefix_len",
        "requests",
        "residual_requests",
    )


def _aggregate_by_address(requests: DataFrame) -> DataFrame:
    return (
        filter_valid_addresses(requests)
        .groupBy("ip_num")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )
