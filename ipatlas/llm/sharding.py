"""Assign documents to size-balanced shards using longest-processing-time scheduling (Graham, 1969)."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, digest, text_or_empty
from ipatlas.operators.ordering import rank_in_slices
from ipatlas.storage import materialize_as_parquet

_PLAN_SCHEMA = pa.schema(
    {"load": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    repeat_limit: int = 10_000,
) -> DataFrame:
    """Add each document's ``size`` (UTF-8 bytes plus 1), zero-based ``shard`` and zero-based ``slot`` in that shard.

    Documents with the same ``group`` (by default, the same text) share a shard. Groups are assigned largest first
    to the shard with the fewest bytes, breaking ties by lowest shard number. Groups of equal size are
    interchangeable, so scheduling runs on the size histogram, which has at most sqrt(2n) rows for a corpus of n
    bytes. Slots are contiguous, in a deterministic pseudo-random order.

    Null text and null groups are treated as empty strings, and a null id is an ordinary id. Rows with the same id,
    text and group get adjacent slots in arbitrary order. More than ``repeat_limit`` such duplicates are numbered
    across multiple tasks, so the limit bounds task size without affecting the result. A group larger than a shard's
    share gets its own shard. Text may be any length. Existing columns matching the output names are replaced
    (case-insensitively). Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    text_key = digest(text_or_empty())
    group_key = (
        text_key
        if group is None
        else digest(F.coalesce(group.cast("string"), F.lit("")))
    )
    row_key = digest(
        F.concat(text_key, group_key, F.concat_ws("", "doc_id").cast("binary"))
    )
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    row_counts = docs.groupBy(
        row_key.alias("row_key"), group_key.alias("group_key"), size.alias("size")
    ).count()
    rows = materialize_as_parquet(row_counts, "shard-rows")
    assigned_df = materialize_as_parquet(
        rows.join(_assign_groups_to_shards(rows, num_shards), "group_key"),
        "placed-rows",
    )
    slots = _with_exclusive_prefix_sum(assigned_df, "shard", "row_key", F.col("count"))
    slots = materialize_as_parquet(
        slots.select("row_key", "size", "shard", "before", "count"), "slots"
    )

    temp = TempColumns(docs)
    numbered_df = _with_occurrence_numbers(
        temp.add(docs, row_key=row_key), slots, temp, repeat_limit
    )
    return temp.finish(
        numbered_df,
        size=temp["size"],
        shard=temp["shard"],
        slot=temp["before"] + temp["repeat"] - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot, and read it back."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .to(sharded_df.schema.toNullable())
    )


def schedule_groups(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield the size and per-shard group counts for each ``(size, number of groups)`` entry, given largest first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, num_groups in histogram:
        shard_counts = (
            _bulk_assign_groups(heap, size, num_groups)
            if num_groups > num_shards
            else Counter()
        )
        for _ in range(num_groups - shard_counts.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_counts[shard] += 1
        yield size, +shard_counts


def _bulk_assign_groups(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign groups in one step, equivalent to running the greedy heap loop until fewer groups than shards remain."""

    def count_groups_to_reach(level: int) -> Counter[int]:
        return Counter(
            {shard: max(0, -((load - level) // size)) for load, shard in heap}
        )

    level = (
        bisect_right(
            range(heap[0][0] + size * num_groups + 1),
            num_groups,
            key=lambda level: count_groups_to_reach(level).total(),
        )
        - 1
    )
    shard_counts = count_groups_to_reach(level)
    heap[:] = sorted((load + size * shard_counts[shard], shard) for load, shard in heap)
    return shard_counts


def _with_occurrence_numbers(
    docs: DataFrame, slots: DataFrame, temp: TempColumns, repeat_limit: int
) -> DataFrame:
    """Join each row to ``slots`` and add ``repeat``, its one-based row number among rows with the same key."""
    is_hot_key = F.col("count") > repeat_limit
    row_number = F.row_number().over(
        Window.partitionBy(temp["row_key"]).orderBy(temp["row_key"])
    )
    regular_df = temp.add(
        temp.join(docs, slots.filter(~is_hot_key), "row_key", "inner"),
        repeat=row_number,
    )
    if slots.filter(is_hot_key).isEmpty():
        return regular_df
    # Duplicate rows differ only by input partition id. Materialize it, because it can change on recomputation.
    skewed_df = temp.join(
        temp.add(docs, part=F.spark_partition_id()),
        slots.filter(is_hot_key),
        "row_key",
        "inner",
    )
    packed_df = skewed_df.select(
        temp["row_key"].alias("row_key"),
        temp["part"].alias("part"),
        F.struct("*").alias("document"),
    )
    numbered_df = rank_in_slices(
        materialize_as_parquet(packed_df, "repeated-rows"),
        ["row_key"],
        "part",
        "part",
        "repeat",
    )
    unpacked_df = numbered_df.select(
        "document.*", F.col("repeat").alias(temp.name("repeat"))
    )
    return regular_df.unionByName(unpacked_df.drop(temp.name("part")))


def _assign_groups_to_shards(df: DataFrame, num_shards: int) -> DataFrame:
    groups = materialize_as_parquet(
        df.groupBy("group_key").agg(F.expr("sum(size * count) AS load")), "shard-groups"
    )
    histogram = sorted(
        map(tuple, groups.groupBy("load").count().collect()), reverse=True
    )
    plan_rows = [
        {
            "load": load,
            "shards": list(shard_counts),
            "ends": list(accumulate(shard_counts.values())),
        }
        for load, shard_counts in schedule_groups(histogram, num_shards)
    ]
    plan_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA)
    )
    numbered_df = _with_exclusive_prefix_sum(
        groups, "load", "group_key", F.lit(1)
    ).join(plan_df, "load")
    assignments = numbered_df.selectExpr(
        "group_key", "shards[size(filter(ends, last -> last <= before))] AS shard"
    )
    return materialize_as_parquet(assignments, "group-shards")


def _with_exclusive_prefix_sum(
    df: DataFrame, key: str, order_by: str, weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per key, ordered by the digest column ``order_by``.

    Each key is split into slices by digest range, so only one slice has to be sorted at a time.
    """
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    digest_prefix = F.conv(F.hex(F.substring(order_by, 1, 4)), 16, 10).cast("bigint")
    sliced_df = df.withColumns(
        {"slice": F.shiftright(digest_prefix * num_slices, 32), "weight": weight}
    )
    slice_offsets = (
        sliced_df.groupBy(key, "slice")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            key,
            "slice",
            f"sum(weight) OVER (PARTITION BY {key} ORDER BY slice) - weight AS earlier",
        )
    )
    local_sum_sql = (
        f"sum(weight) OVER (PARTITION BY {key}, slice ORDER BY {order_by}) - weight"
    )
    joined_df = sliced_df.join(slice_offsets, [key, "slice"])
    return joined_df.selectExpr(*df.columns, f"earlier + {local_sum_sql} AS before")
