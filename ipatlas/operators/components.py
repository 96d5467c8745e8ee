"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.operators import local_components
from ipatlas.operators.joins import LookupTable
from ipatlas.storage import checkpoint, checkpoint_with_stats

cloudpickle.register_pickle_by_value(local_components)

_EDGES_A_TASK = 250_000


def with_components(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each node's connected component over ``src``-``dst`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    lowest-ranked node it is connected to within any partition, using pseudo-random ranks, and relabels the edges.
    The graph shrinks geometrically, even for long paths, until no edges remain and the components are final.

    Larger partitions contract more per iteration, so edges are coalesced to a fixed target partition size.
    Isolated nodes are excluded from the iterations.
    """
    labels = None
    for iteration in count():
        edges, stats = checkpoint_with_stats(_normalize_edges(edges), edges="count(*)")
        if stats["edges"] == 0:
            break
        edges = edges.coalesce(math.ceil(stats["edges"] / _EDGES_A_TASK))
        if labels is None:
            labels = (
                edges.selectExpr("explode(array(src, dst)) AS node")
                .distinct()
                .selectExpr("*", "node AS label")
            )
        leaders = LookupTable.stored(_select_leaders(edges, iteration))
        edges = _relabel_with_leaders(
            _relabel_with_leaders(edges, "src", leaders), "dst", leaders
        )
        labels = checkpoint(_relabel_with_leaders(labels, "label", leaders))
    nodes = nodes.selectExpr("*", f"{node_column} AS component")
    if labels is None:
        return nodes
    return _relabel_with_leaders(
        nodes,
        "component",
        LookupTable.stored(labels.selectExpr("node", "label AS _leader")),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = (
        "bigint(least(src, dst)) AS src",
        "bigint(greatest(src, dst)) AS dst",
    )
    return edges.filter("src != dst").selectExpr(*ordered_endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "src", "dst", f"xxhash64(src, {seed})", f"xxhash64(dst, {seed})"
    )
    candidates = ranked_edges.mapInArrow(
        local_components.contract_batches, "node BIGINT, leader BIGINT, rank BIGINT"
    )
    return (
        candidates.groupBy("node")
        .agg(F.expr("min_by(leader, rank) AS _leader"))
        .filter("node != _leader")
    )


def _relabel_with_leaders(
    df: DataFrame, column: str, leaders: LookupTable
) -> DataFrame:
    joined_df = leaders.with_rows(
        leaders.rows.withColumnRenamed("node", column)
    ).attach(df, [column])
    return joined_df.withColumn(column, F.expr(f"coalesce(_leader, {column})")).select(
        *df.columns
    )
