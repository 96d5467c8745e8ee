"""Lookup joins that choose a strategy based on table size and key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from ipatlas.storage import checkpoint_with_stats

BROADCAST_BYTES_CONF = "spark.ipatlas.broadcastBytes"

# Takes a sampling fraction and returns the sampled fact keys, each with the ``count`` of rows it represents.
Sampler = Callable[[float], DataFrame]

_DEFAULT_BROADCAST_BYTES = 256 << 20
_FIELD_BYTES = 8
_HASH_JOIN_BYTES_PER_TASK = 32 << 20
_HOT_KEY_SHARE = 0.002
_HOT_KEY_SAMPLE_FRACTION = 0.02
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class TableSize:
    """A table's row count, estimated total size and estimated maximum row size."""

    rows: int
    total_bytes: int
    widest_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> TableSize:
        row_size = row_size_sql(df)
        stats = df.selectExpr(
            "count(*)", f"sum({row_size})", f"max({row_size})"
        ).collect()[0]
        return cls(*(value or 0 for value in stats))


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with an upper bound on its size, which determines the join strategy.

    A table within ``spark.ipatlas.broadcastBytes`` is broadcast, so the fact side is never shuffled. A
    larger one uses a shuffle join, with the fact side's hot keys salted across many tasks. Only a
    checkpointed table has ``stats``.
    """

    rows: DataFrame
    max_bytes: int
    stats: dict[str, Any] | None = None
    may_broadcast: bool = True

    @classmethod
    def stored(cls, df: DataFrame, **aggregates: str) -> LookupTable:
        """Checkpoint ``df`` and measure its size. Results of additional SQL aggregates are added to ``stats``."""
        df, stats = checkpoint_with_stats(
            df, _bytes=f"sum({row_size_sql(df)})", **aggregates
        )
        return cls(df, stats["_bytes"] or 0, stats)

    @classmethod
    def bounded(cls, df: DataFrame, max_bytes: int) -> LookupTable:
        """Keep ``df`` lazy if ``max_bytes`` is within the broadcast threshold; otherwise checkpoint and measure it."""
        return (
            cls(df, max_bytes)
            if max_bytes <= get_broadcast_threshold(df.sparkSession)
            else cls.stored(df)
        )

    def with_rows(self, df: DataFrame) -> LookupTable:
        """Return a copy backed by ``df``. The size bound is reused, so ``df`` must be no wider than the original."""
        return replace(self, rows=df)

    def kept(self) -> LookupTable:
        """Return a checkpointed copy, or this table if it is already checkpointed."""
        return (
            self
            if self.stats is not None
            else replace(self.stored(self.rows), may_broadcast=self.may_broadcast)
        )

    def shuffled(self) -> LookupTable:
        """Return a copy that always uses a shuffle join, so it consumes no driver memory."""
        return replace(self, may_broadcast=False)

    @property
    def is_small(self) -> bool:
        """Whether the table is broadcast."""
        return self.may_broadcast and self.max_bytes <= get_broadcast_threshold(
            self.rows.sparkSession
        )

    def attach(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        condition: str | None = None,
        how: str = "left",
        add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
        may_be_skewed: bool = True,
        sample: Sampler | None = None,
        few_per_key: bool = False,
    ) -> DataFrame:
        """Join ``fact_df`` to this table on the ``on`` columns, adding the table's non-key columns.

        ``condition`` is an additional SQL join predicate, and ``how`` is ``left``, ``inner``, ``left_semi``
        or ``left_anti``. Null keys never match. If the join keys are expensive to compute, derive them in
        ``add_keys`` so that hot key detection computes them only for its sample. Pass ``may_be_skewed=False``
        to skip detection when there can be no hot keys. Streams cannot be sampled in advance, so their skew is
        left to adaptive query execution. If ``fact_df`` is the output of another join, sampling it would run
        that join in full; pass a ``sample`` function that samples upstream of the join instead.

        Set ``few_per_key`` if the table has few rows per key and so splits into small, even partitions. This enables a
        shuffle hash join, which streams the salted fact rows without sorting, so task memory does not grow with them.
        """
        if self.is_small:
            return _join(
                add_keys(fact_df), self.rows.hint("broadcast"), on, condition, how
            )
        if fact_df.isStreaming or not may_be_skewed:
            return _join(add_keys(fact_df), self.rows.hint("merge"), on, condition, how)

        if sample:
            is_hot = _weighted_hot_key_predicate(sample(_HOT_KEY_SAMPLE_FRACTION), on)
        else:
            is_hot = _hot_key_predicate(
                add_keys(fact_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)), on
            )
        shuffle_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = _SALTS_PER_PARTITION * shuffle_partitions
        # Salt by input partition ID: unlike a random salt, it is deterministic across task retries.
        salted_df = add_keys(fact_df).selectExpr(
            "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
        )
        lookup_df = self.rows.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
        )
        join_keys = [*on, "_salt"]
        if is_hot == "false":
            # Spark drops a constant salt from the join keys, which would cause a second shuffle of both sides.
            join_keys, lookup_df = list(on), self.rows
        if few_per_key:
            # The hash table cannot spill. An explicit partition count stops Spark from coalescing the partitions.
            num_partitions = max(
                shuffle_partitions, self.max_bytes // _HASH_JOIN_BYTES_PER_TASK + 1
            )
            salted_df = salted_df.repartition(num_partitions, *join_keys)
            lookup_df = lookup_df.repartition(num_partitions, *join_keys)
        return _join(
            salted_df,
            lookup_df.hint("shuffle_hash" if few_per_key else "merge"),
            join_keys,
            condition,
            how,
        ).drop("_salt")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the configured threshold in bytes. The default is 256 MiB, capped at 1/16 of the driver heap."""
    if configured := spark.conf.get(BROADCAST_BYTES_CONF, None):
        return int(configured)
    return min(
        _DEFAULT_BROADCAST_BYTES, spark._jvm.Runtime.getRuntime().maxMemory() // 16
    )


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    condition: str | None,
    how: str,
) -> DataFrame:
    if condition is None:
        return fact_df.join(lookup_df, list(on), how)
    key_aliases = {key: f"_table_{key}" for key in on}
    keys_match = " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        F.expr(f"{keys_match} AND ({condition})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def _hot_key_predicate(sample: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL predicate matching up to 500 keys, including null, that are frequent in the sample.

    The sample only affects partitioning: the join result is the same whichever keys are detected.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        sample.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], _HOT_KEY_SHARE)
        .collect()[0][0]
    )
    return (
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )


def _weighted_hot_key_predicate(sample: DataFrame, keys: Sequence[str]) -> str:
    """Like :func:`_hot_key_predicate`, for a sample whose rows are weighted by ``count``."""
    key_hash = f"xxhash64({', '.join(keys)})"
    totals_df = sample.groupBy(F.expr(f"{key_hash} AS key_hash")).agg(
        F.expr("sum(count) AS total")
    )
    hot_keys = (
        totals_df.orderBy(F.desc("total"), "key_hash")
        .limit(round(1 / _HOT_KEY_SHARE))
        .collect()
    )
    return (
        f"{key_hash} IN ({', '.join(str(row.key_hash) for row in hot_keys)})"
        if hot_keys
        else "false"
    )


def row_size_sql(df: DataFrame) -> str:
    """Return a SQL expression for an upper estimate of a row's size in Spark's binary format."""
    terms = [f"{_FIELD_BYTES * (len(df.schema) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0) + {_FIELD_BYTES}")
        elif isinstance(field.dataType, DecimalType):
            terms.append(f"{2 * _FIELD_BYTES}")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            terms.append(
                f"{_FIELD_BYTES}L * coalesce(octet_length(string(`{field.name}`)), 0)"
            )
    return " + ".join(terms)
