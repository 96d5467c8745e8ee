"""Change detection for networks between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import filter_valid_networks
from ipatlas.operators.snapshots import Snapshots, date_literal_sql


def pair_consecutive_versions(blocks: Snapshots, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of consecutive snapshots and per network present in either of them.

    The output has the newer ``snapshot_date``, ``range_start``, ``prefix_len``, the flags ``in_old`` and
    ``in_new``, and each column as ``old_<name>`` and ``new_<name>``, taken from the network's first row in that
    snapshot. Each row is emitted for both comparisons it belongs to, so all dates need one scan and one shuffle.
    """
    first_date = date_literal_sql(blocks.dates[0] if blocks.dates else None)
    stack_sql = "stack(2, snapshot_date, block_ord, NULL, _next_date, NULL, block_ord) AS (snapshot_date, new_ord, old_ord)"
    aggregates = []
    for side in ("old", "new"):
        aggregates.append(f"count({side}_ord) > 0 AS in_{side}")
        aggregates += [
            f"min_by({name}, {side}_ord) AS {side}_{name}" for name in columns
        ]
    return (
        filter_valid_networks(blocks.rows)
        .withColumn("_next_date", blocks.following("snapshot_date"))
        .selectExpr("range_start", "prefix_len", *columns, stack_sql)
        .filter(f"snapshot_date > {first_date}")
        .groupBy("snapshot_date", "range_start", "prefix_len")
        .agg(*map(F.expr, aggregates))
    )
