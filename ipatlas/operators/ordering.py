"""First-per-key, top-N and row numbering operators that never move a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipatlas.storage import checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the lowest ``order_column`` per key and that row's ``columns``, including nulls.

    ``order_column`` must be unique. Partial aggregation reduces hot keys before the shuffle.
    """
    first_values = (
        F.expr(f"min_by({name}, {order_column}) AS {name}") for name in columns
    )
    return df.groupBy(*keys).agg(
        F.expr(f"min({order_column}) AS {order_column}"), *first_values
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows in a total order with a 1-based ``position``. Only those move to a single task."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``position``. The SQL ``order_by`` must be a total order.

    The limit is first applied within each input partition, so a large group is never shuffled in full.
    """
    partition_by = ", ".join(keys)
    # Spark pushes the limit below the shuffle automatically, but only for limits up to this threshold.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _limit_per_group(
            df.selectExpr("*", "spark_partition_id() AS _part"),
            f"{partition_by}, _part",
            order_by,
            limit,
        )
        df = df.drop("_part", "position")
    return _limit_per_group(df, partition_by, order_by, limit)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in a total order, using a distributed sort and a checkpoint.

    A row's number is its offset in its partition plus the size of all earlier partitions. Only the sizes are collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_OFFSET_BITS)
    row_offset = F.col(output_column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ]
    )
    return sorted_df.withColumn(
        output_column, F.lit(partition_offsets)[partition_id] + row_offset
    )


def rank_in_slices(
    df: DataFrame, keys: Sequence[str], slice_by: str, order_by: str, output_column: str
) -> DataFrame:
    """Add a 1-based rank within each group, sorting only one slice of a group at a time.

    The ``slice_by`` column must be non-decreasing in the total order ``order_by``. A row's rank is its rank
    within its slice plus the row count of the group's earlier slices.
    """
    slice_keys = [*keys, slice_by]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets_df = (
        df.groupBy(*slice_keys)
        .count()
        .selectExpr(
            *slice_keys,
            f"sum(count) OVER ({partition_clause} ORDER BY {slice_by}) - count AS _before",
        )
    )
    slice_rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(slice_keys)} ORDER BY {order_by})"
    )
    ranked_df = df.selectExpr("*", f"{slice_rank_sql} AS _within").join(
        offsets_df, slice_keys
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_before, _within)", f"_before + _within AS {output_column}"
    )


def _limit_per_group(
    df: DataFrame, partition_by: str, order_by: str, limit: int
) -> DataFrame:
    position_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position_sql).filter(f"position <= {limit:d}")
