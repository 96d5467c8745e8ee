"""Score documents with a context-mixing language model trained on the same corpus.

Text blocks are tokenized into bags of units (``kernels.units``). The distinct units are sorted and partitioned into
bounded-size shards called *lanes*, and counts for contexts shared across lanes are aggregated by hash in Spark. Mixers
are trained per lane, each lane then computes the coding cost of its units, and the costs are joined back to the blocks.
Each shuffled row is a unit or a context, so shuffle volume grows at most linearly with the corpus. The only part of the
model collected to the driver is the mixer's few thousand parameters.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ipatlas.llm.corpus import let, text_or_empty
from ipatlas.llm.kernels import context_mixing, units
from ipatlas.llm.kernels.context_mixing import Mixer
from ipatlas.llm.kernels.units import CONTEXT_BYTES, Splitter
from ipatlas.operators.ordering import add_row_numbers
from ipatlas.storage import (
    materialize_as_parquet,
    temporary_storage,
    new_working_folder_path,
    write_and_reload,
)

CHUNK_BYTES = 24

_IS_HEAD_SQL = (
    f"length(unit) > {CONTEXT_BYTES} AND substring(unit, {CONTEXT_BYTES}, 1) = X'20'"
)
_SHARED_COUNTS_SCHEMA = "lane BIGINT, context BIGINT, followers ARRAY<BIGINT>"
_MIXER_UPDATES_SCHEMA = "index BIGINT, value DOUBLE, squares DOUBLE"
_COST_COLUMNS = ["bits", "own_bits"]
_SUM_COLUMN_TYPES = {
    "n_tokens": "BIGINT",
    "n_known": "BIGINT",
    "n_bytes": "BIGINT",
    "unigram_log10": "DOUBLE",
    "bits": "DOUBLE",
}


def score_documents(
    docs: DataFrame, train_on: Column | None = None, lane_pieces: int = 1 << 15
) -> DataFrame:
    """Return one row per document with its coding cost in ``bits``, ``bits_per_byte`` and ``log10_probability``.

    Each text is tokenized into words, with A-Z lowercased, a space after each word and one end token, giving
    ``n_tokens`` tokens in ``n_bytes`` bytes. A word's first three bytes are conditioned on the three bytes preceding
    it, and the rest on the word's own prefix. Limiting the context this way lets each distinct word be scored once.

    The model is trained on rows where ``train_on`` is true (all rows by default). The predictors count every bit of
    the training data. The mixer is trained online on every byte, in lanes of ``lane_pieces`` distinct words, and the
    per-lane mixers are then averaged. Both training and scoring use leave-one-out counts, so a training text costs
    about as much as it would if held out, unless it is repetitive. Scores do not depend on row order or on other
    held-out rows.

    As a baseline, ``unigram_log10`` is the text's log probability from exact token counts with add-0.1 smoothing.
    ``n_known`` is the number of its tokens that occur among the ``train_tokens``. The vocabulary stays distributed.

    A null or empty text consists of just the end token. Long texts are read in 2 MiB slices, and long words are
    encoded in 24-byte chunks. Duplicate rows are all counted and returned with the same score. IDs, including nulls,
    are passed through, and other columns are ignored. With no training data, each input bit costs one bit. Empty
    input returns no rows.
    """
    is_training = (
        F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False))
    )
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        is_training.alias("trained_on"),
        text_or_empty().alias("text"),
    )
    blocks_df = materialize_as_parquet(
        texts_df.mapInArrow(
            Splitter().split_blocks, from_arrow_schema(units.BLOCK_SCHEMA)
        ),
        "units",
    )
    block_units_df = blocks_df.where("number IS NOT NULL")
    unit_counts_df = block_units_df.groupBy("unit").agg(F.sum("count").alias("count"))
    token_counts_df = unit_counts_df.selectExpr(
        "*", f"IF({_IS_HEAD_SQL}, NULL, count) AS token_count"
    )
    vocab_df = materialize_as_parquet(
        token_counts_df.withColumn("unit_id", F.monotonically_increasing_id()),
        "vocabulary",
    )
    total_tokens, distinct_tokens = vocab_df.selectExpr(
        "coalesce(sum(token_count), 0)", "count_if(token_count > 0)"
    ).first()
    unit_costs_df = _compute_unit_costs(vocab_df, lane_pieces)
    denominator = total_tokens + units.SMOOTHING * (distinct_tokens + 1)
    block_costs_df = (
        block_units_df.select("block", "number", "unit")
        .join(unit_costs_df.hint("merge"), "unit")
        .drop("unit")
    )
    return _aggregate_bag_scores(
        blocks_df.where("number IS NULL"), block_costs_df, denominator
    ).withColumns(
        {
            "train_tokens": F.lit(total_tokens).cast("bigint"),
            "bits_per_byte": F.col("bits") / F.col("n_bytes"),
            "log10_probability": F.col("bits") * -math.log10(2),
        }
    )


def _compute_unit_costs(vocab_df: DataFrame, lane_pieces: int) -> DataFrame:
    """Return each ``unit`` with its ``token_count``, ``bits`` and ``own_bits``. All other model state is discarded."""
    scorable_df = vocab_df.where(F.length("unit") > CONTEXT_BYTES)
    exploded_chunks = F.posexplode(let(F.col("unit"), _pieces))
    spark = vocab_df.sparkSession
    chunks_df = scorable_df.select(
        "unit_id", "count", exploded_chunks.alias("place", "piece")
    )
    score_fn = partial(
        context_mixing.score_lane, mixer=_fit(chunks_df.where("count > 0"), lane_pieces)
    )
    folder = new_working_folder_path(spark, "prices")
    with temporary_storage(spark):
        costs_df = _apply_per_lane(
            chunks_df,
            lane_pieces,
            score_fn,
            "unit_id BIGINT, bits DOUBLE, own_bits DOUBLE",
        )
        costs_df = costs_df.groupBy("unit_id").agg(
            *(F.sum(name).cast("float").alias(name) for name in _COST_COLUMNS)
        )
        scored_df = vocab_df.join(costs_df, "unit_id", "left").fillna(0, _COST_COLUMNS)
        return write_and_reload(
            scored_df.select("unit", "token_count", *_COST_COLUMNS), folder
        )


def _pieces(unit: Column) -> Column:
    """Split a unit into chunks that encode the same bytes, each prefixed with the previous chunk's tail as context."""
    starts = F.sequence(F.lit(1), F.length(unit) - CONTEXT_BYTES, F.lit(CHUNK_BYTES))
    return F.transform(
        starts, lambda start: F.substring(unit, start, CONTEXT_BYTES + CHUNK_BYTES)
    )


def _fit(chunks_df: DataFrame, lane_pieces: int) -> Mixer:
    """Train one mixer per lane and average each parameter, weighting lanes by their gradient magnitude for it."""
    with temporary_storage(chunks_df.sparkSession):
        updates_df = _apply_per_lane(
            chunks_df, lane_pieces, context_mixing.train_lane, _MIXER_UPDATES_SCHEMA
        )
        avg_weights = (
            updates_df.groupBy("index")
            .agg(F.expr("sum(value * sqrt(squares)) / sum(sqrt(squares))"))
            .toArrow()
        )
    mixer = Mixer()
    mixer.values[avg_weights[0].to_numpy()] = avg_weights[1].to_numpy()
    return mixer


def _apply_per_lane(
    chunks_df: DataFrame, lane_pieces: int, kernel: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply a kernel to each lane and the global counts of its shared contexts (at most 256 next bytes per context)."""

    def apply_kernel(lane: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return kernel(lane, shared_counts)

    ranked_df = add_row_numbers(
        chunks_df, ["piece", "count", "unit_id", "place"], "rank"
    )
    # Lanes are small but CPU-intensive, so adaptive query execution would coalesce them into too few tasks.
    num_partitions = int(
        chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    lanes_df = ranked_df.selectExpr(
        "* EXCEPT (place)", f"rank DIV {lane_pieces:d} AS lane"
    ).repartition(num_partitions, "lane")
    lane_counts_df = materialize_as_parquet(
        lanes_df.groupBy("lane").applyInArrow(
            context_mixing.count_shared_contexts, _SHARED_COUNTS_SCHEMA
        ),
        "contexts",
    )
    global_counts_df = (
        lane_counts_df.selectExpr("context", "explode(followers) AS follower")
        .groupBy("context", F.expr("follower & 255 AS byte"))
        .agg(F.expr("sum(shiftright(follower, 8)) AS count"))
        .groupBy("context")
        .agg(F.expr("collect_list(shiftleft(count, 8) | byte) AS followers"))
    )
    shared_counts_df = lane_counts_df.drop("followers").join(
        global_counts_df.hint("merge"), "context"
    )
    return (
        lanes_df.groupBy("lane")
        .cogroup(shared_counts_df.groupBy("lane"))
        .applyInArrow(apply_kernel, schema)
    )


def _aggregate_bag_scores(
    bags: DataFrame, block_costs_df: DataFrame, denominator: float
) -> DataFrame:
    def score_block(slices: pa.Table, costs: pa.Table) -> pa.Table:
        return units.score_block(slices, costs, denominator)

    schema = "row BIGINT, doc_id BIGINT, trained_on BOOLEAN, " + ", ".join(
        map(" ".join, _SUM_COLUMN_TYPES.items())
    )
    # Both sides derive from the same table, so rename the grouping key to avoid ambiguous column references.
    input_dfs = (bags.select("block", "docs", "bags"), block_costs_df)
    grouped_slices, grouped_costs = (
        df.withColumnRenamed("block", "home").groupBy("home") for df in input_dfs
    )
    partial_scores = (
        grouped_slices.cogroup(grouped_costs)
        .applyInArrow(score_block, schema)
        .groupBy("row", "doc_id", "trained_on")
    )
    return partial_scores.agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)
    ).drop("row")
