"""Jobs that analyze overlapping blocks. CIDR blocks never partially overlap: one always contains the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import filter_valid_networks
from ipatlas.operators.containment import cidr_join
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.ranges import (
    RANGE_SIZE_SQL,
    deduplicate_networks,
    find_enclosing_networks,
    resolve_block_ranges,
)
from ipatlas.sources.tables import Tables


def overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of overlapping blocks within a snapshot, where file order decides the lookup result.

    Each block is joined to its enclosing networks, so the cost scales with the number of actual pairs. A network
    listed n times still produces n(n-1)/2 pairs; :func:`shadowed_blocks` summarizes the effect in one row per block.
    """
    snapshots = Tables(spark, data_dir).blocks.rows
    join_keys = ["snapshot_date", "range_start", "prefix_len"]
    blocks = filter_valid_networks(snapshots)
    enclosing = LookupTable.stored(
        find_enclosing_networks(snapshots, by=["snapshot_date"]).select(*join_keys)
    )
    outer = enclosing.attach(
        blocks.select(*join_keys, "block_ord", "geoname_id"), join_keys, how="left_semi"
    )
    inner = blocks.selectExpr(
        "snapshot_date",
        "range_start",
        "prefix_len AS inner_len",
        "block_ord AS inner_ord",
        "geoname_id AS inner_id",
    )
    # Repartition to avoid skew: duplicates of a network are adjacent in the files, so one task would build all their pairs.
    pairs = cidr_join(
        inner.repartition("inner_ord"),
        outer,
        "range_start",
        "inner_len",
        by=["snapshot_date"],
    )
    return pairs.filter("prefix_len < inner_len OR block_ord < inner_ord").selectExpr(
        "snapshot_date",
        "least(block_ord, inner_ord) AS earlier_ord",
        "greatest(block_ord, inner_ord) AS later_ord",
        """CASE WHEN prefix_len = inner_len THEN 'same'
                WHEN block_ord < inner_ord THEN 'earlier_wider'
                ELSE 'later_wider' END AS relation""",
        "shiftleft(1L, 32 - inner_len) AS shared_addresses",
        "geoname_id <=> inner_id AS same_geoname",
    )


def shadowed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current blocks that are fully or partially shadowed by earlier blocks.

    Each row includes the number of addresses that still resolve to the block, and the first block that shadows it.
    """
    blocks = Tables(spark, data_dir).blocks.current
    resolved_counts = (
        resolve_block_ranges(blocks, columns=())
        .groupBy("block_ord")
        .agg(F.expr(f"sum({RANGE_SIZE_SQL}) AS won"))
    )
    shadowed = (
        _build_overlap_lookup(blocks)
        .attach(
            filter_valid_networks(blocks),
            ["range_start", "prefix_len"],
            "first_hider_ord < block_ord",
            how="inner",
        )
        .join(resolved_counts, "block_ord", "left")
    )
    return shadowed.selectExpr(
        "block_ord",
        "network",
        f"{RANGE_SIZE_SQL} AS addresses",
        "coalesce(won, 0) AS won_addresses",
        "won IS NULL AS unreachable",
        "first_hider_ord",
    )


def _build_overlap_lookup(blocks: DataFrame) -> LookupTable:
    """Build a lookup from each network to the lowest ``block_ord`` among its duplicates, supernets and subnets."""
    inner = deduplicate_networks(blocks).selectExpr(
        "range_start AS inner_start",
        "prefix_len AS inner_len",
        "block_ord AS inner_ord",
    )
    outer = find_enclosing_networks(blocks).selectExpr(
        "*", "range_start AS outer_start"
    )
    symmetric_pairs = cidr_join(inner, outer, "inner_start", "inner_len").selectExpr(
        """stack(2, inner_start, inner_len, block_ord,
                    outer_start, prefix_len, inner_ord) AS (range_start, prefix_len, block_ord)"""
    )
    first_overlaps = symmetric_pairs.groupBy("range_start", "prefix_len").agg(
        F.expr("min(block_ord) AS first_hider_ord")
    )
    return LookupTable.stored(first_overlaps)
