"""Mix sources to target weights using Pareto order sampling (Rosen, 1997). Runs no Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, text_or_empty, split_words
from ipatlas.operators.ordering import add_row_numbers
from ipatlas.storage import materialize_as_parquet

WeightFunction = Callable[[DataFrame], DataFrame]

_BINS = 4096


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources_df.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default_weight)),
        )

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(
            sources_df, [F.asc_nulls_last("source")], "position"
        )
        return numbered_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("position") % len(weights)]
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with ``size``, ``source_size`` and ``target``.

    Sizes are word counts. ``weigh`` adds a ``weight`` column to a DataFrame with one row per ``source``. A budget of
    ``total_share`` times the total word count is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed.

    Every document first gets one copy per full pass over its source that fits in the target. Documents are then
    sampled for one extra copy, with a probability that grows with the square root of their size, which reduces the
    variance of the source's word count. They are ranked by random odds divided by inclusion odds. The sample size is
    fixed in words: the sample is the prefix of that ranking that comes closest to the target. Random draws are hashes
    of the seed, ID and text, so results are deterministic regardless of partitioning.

    A null or empty text has size 0 and never gets the extra copy. Null is treated as a regular source. Rows with the
    same ID and text are all returned and are sampled together. Other rank ties are broken by the draw. Each text,
    regardless of length, is split into words once in each of two scans. Empty input returns no rows.
    """
    if total_share < 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "total_share must not be negative, and max_copies must be a whole number from 1"
        )
    sampling_cols = {
        "source_key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "size": F.size(split_words(text_or_empty())).cast("bigint"),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    sizes_df = materialize_as_parquet(
        docs.select(
            "source", *(value.alias(name) for name, value in sampling_cols.items())
        ),
        "sizes",
    )
    targets_df = _compute_source_targets(sizes_df, weigh, total_share, max_copies)
    plan_df = materialize_as_parquet(
        targets_df.join(
            _compute_rank_cutoffs(sizes_df.join(targets_df, "source_key")),
            "source_key",
            "left",
        ),
        "mix-plan",
    )

    temp_cols = TempColumns(docs)
    joined_df = temp_cols.join(
        temp_cols.add(docs, **sampling_cols), plan_df, "source_key"
    )
    rank = _pareto_rank(temp_cols.__getitem__)
    is_sampled = F.when(
        _rank_bin(rank) == temp_cols["cut_bin"], rank <= temp_cols["last"]
    ).otherwise(_rank_bin(rank) < temp_cols["cut_bin"])
    copies = temp_cols["whole"] + F.when(
        (temp_cols["size"] > 0) & (temp_cols["remainder"] > 0) & is_sampled, 1
    ).otherwise(0)
    return temp_cols.finish(
        joined_df,
        **{name: temp_cols[name] for name in ("size", "source_size", "target")},
        copies=copies,
    )


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each document, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return plan_mix(packed_df, weigh, total_share, max_copies, seed).select(
        F.inline(F.array_repeat("document", "copies"))
    )


def _sampling_weight(size: Column) -> Column:
    """Return the unnormalized inclusion probability, rounded up to an integer so that sums are exact in any order."""
    return F.ceil(F.sqrt(size))


def _compute_source_targets(
    sizes_df: DataFrame, weigh: WeightFunction, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count, split into ``whole`` copies and a ``remainder`` in words."""
    weighted_size = F.sum(
        (F.col("size") * _sampling_weight(F.col("size"))).cast("decimal(28, 0)")
    ).cast("double")
    totals_df = sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("tilted")
    )
    sources_df = materialize_as_parquet(weigh(totals_df), "sources")
    max_words = (F.col("source_size") * max_copies).cast("double")

    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)) * max_copies,
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (total_share * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped

    target = F.least(max_words, F.col("weight") * words_per_weight)
    whole_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    ).cast("int")
    remainder = target - whole_copies * F.col("source_size")
    target_cols = {"target": target, "whole": whole_copies, "remainder": remainder}
    return sources_df.withColumns(target_cols).select(
        "source_key", "source_size", "tilted", *target_cols
    )


def _pareto_rank(get_column: Callable[[str], Column]) -> Column:
    """Return a document's Pareto sort key: its odds ratio (0 if inclusion is certain), then its draw as a tiebreaker."""
    uniform = (F.shiftrightunsigned(get_column("draw"), 12) + 0.5) / float(1 << 52)
    inclusion_prob = F.least(
        F.try_divide(
            get_column("remainder") * _sampling_weight(get_column("size")),
            get_column("tilted"),
        ),
        F.lit(1.0),
    )
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    return F.struct(odds_ratio.alias("ratio"), get_column("draw").alias("draw"))


def _rank_bin(rank: Column) -> Column:
    return F.ceil(rank["ratio"] / (1 + rank["ratio"]) * _BINS)


def _compute_rank_cutoffs(sizes_df: DataFrame) -> DataFrame:
    """Compute each source's sampling cutoff: the rank bin that contains it and the ``last`` rank sampled in that bin.

    A histogram locates the bin, so only a few thousandths of a source's rows are ever sorted together.
    """
    rank = _pareto_rank(F.col)
    ranked_df = sizes_df.filter("size > 0 AND remainder > 0").withColumns(
        {"rank": rank, "cut_bin": _rank_bin(rank)}
    )
    cutoff_bins_df = (
        ranked_df.groupBy("source_key", "remainder", "cut_bin")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "left",
            F.expr(
                "remainder + words - sum(words) OVER (PARTITION BY source_key ORDER BY cut_bin)"
            ),
        )
        .filter("0 <= left AND left < words")
        .select("source_key", "cut_bin", "left")
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("rank")
    )
    return (
        ranked_df.join(
            materialize_as_parquet(cutoff_bins_df, "cut-bins"),
            ["source_key", "cut_bin"],
        )
        .groupBy("source_key", "cut_bin", "left", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("middle", cumulative_words - F.col("words") / 2)
        .groupBy("source_key", "cut_bin")
        .agg(F.expr("max(IF(middle <= left, rank, NULL)) AS last"))
    )
