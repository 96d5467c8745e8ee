"""Reports that run each operator over a full corpus with production parameters.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality). The conversation and dataset verification reports take DataFrames instead. Every
report returns one row per document or conversation, with digests in place of raw text.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ipatlas.llm.chat_format import format_chats, read_loss_text, read_turns
from ipatlas.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from ipatlas.llm.conversations import CHUNK_ROWS
from ipatlas.llm.corpus import in_fold, read_table, text_or_empty
from ipatlas.llm.decontamination import mark_contamination
from ipatlas.llm.kernels.edit_paths import aggregate_chunks
from ipatlas.llm.language_id import fit_language_model, identify_language
from ipatlas.llm.language_model import score_documents
from ipatlas.llm.line_dedup import drop_shared_lines
from ipatlas.llm.manifest import build_manifest
from ipatlas.llm.mixing import cyclic_weights, plan_mix
from ipatlas.llm.near_duplicates import simhash_components
from ipatlas.llm.quality_classifier import fit_quality_model, score_quality
from ipatlas.llm.quality_rules import apply_quality_rules
from ipatlas.llm.sharding import assign_shards
from ipatlas.llm.substring_dedup import remove_repeated_passages

MIX_PARAMS = {"weigh": cyclic_weights(5, 2, 1), "total_share": 1.5, "max_copies": 2}
NUM_SHARDS = 8

# Reference implementations of two of the reports in plain DuckDB SQL.
BENCHMARK_OVERLAP_SQL = (
    Path(__file__).with_name("benchmark_overlap.sql").read_text(encoding="utf-8")
)
SHARED_LINE_REMOVAL_SQL = (
    Path(__file__).with_name("shared_line_removal.sql").read_text(encoding="utf-8")
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    marked_df = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words ``taken`` per document for a mix of 150% of the corpus, with cyclic source weights 5, 2, 1."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight byte-balanced shards, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it fails the length or repetition rule, and whether all rules pass."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log10 probability under unigram and context-mixing models, holding out a tenth of the ids."""
    return score_documents(
        read_table(spark, data_dir, "documents"), train_on=~in_fold(10, 0)
    ).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_log10 AS base_score",
        "log10_probability AS score",
        "bits_per_byte",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 3-word-shingle SimHash and the minimum id in its component (Hamming distance <= 3)."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when lines of 20+ characters shared by 3+ documents are kept in only one."""
    deduped_df = drop_shared_lines(
        read_table(spark, data_dir, "documents"), min_length=20, min_documents=3
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when every 200-byte substring that occurs more than once is removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out the labels of a third of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    scored_df = score_quality(
        docs,
        fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out)),
    )
    score = F.col("quality_score")
    predicted = (score >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def repair_report(
    turns: DataFrame, known_ids: DataFrame, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Report each conversation's defects, repair cost, audit trail and a digest of its repaired ``role:text`` lines.

    A ``conv_id`` in ``known_ids`` with no turns is an empty conversation and needs no repair. SHA-256 cannot be
    parallelised, so the repaired chunks of a long conversation are streamed through a single task for hashing.
    """
    lines_sql = "transform(turns, turn -> turn.role || ':' || turn.text) AS lines"
    chunks = repair_conversations(turns, piece_rows=piece_rows).selectExpr(
        "* EXCEPT (turns)", lines_sql
    )
    digest_sql = r"sha2(array_join(lines, '\n'), 256) AS repaired_sha256"
    short_df = chunks.where("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", digest_sql
    )
    sorted_chunks = (
        chunks.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    long_df = sorted_chunks.mapInArrow(
        partial(aggregate_chunks, schema=to_arrow_schema(short_df.schema)),
        short_df.schema,
    )
    empty_ids = known_ids.select("conv_id").subtract(turns.select("conv_id").distinct())
    return short_df.union(long_df).union(
        empty_ids.selectExpr(
            "conv_id", *["0L"] * len(COUNT_COLUMNS), "''", "sha2('', 256)"
        )
    )


def chat_report(turns: DataFrame, piece_rows: int = CHUNK_ROWS) -> DataFrame:
    """Format each conversation, parse it back, and report its turns and the text covered by its loss mask.

    Spark cannot hash incrementally, so a long conversation's chunks are concatenated to compute its two digests.
    """
    formatted = F.col("formatted")
    sum_columns = ("n_turns", "formatted_chars", "n_messages")
    parsed_df = format_chats(turns, piece_rows=piece_rows).withColumns(
        {
            "turns": read_turns(formatted),
            "learned": read_loss_text(formatted, F.col("loss_spans")),
        }
    )
    chunks = parsed_df.selectExpr(
        "*",
        "size(turns) AS n_turns",
        "length(formatted) AS formatted_chars",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS said",
    )
    text_columns = ("said", "learned")
    concat_exprs = (
        F.expr(
            f"array_join(sort_array(collect_list(struct(piece, {name}))).{name}, '')"
        )
        for name in text_columns
    )
    long_df = (
        chunks.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(*map(F.sum, sum_columns), *concat_exprs)
    )
    return (
        chunks.where("is_whole")
        .select("conv_id", *sum_columns, *text_columns)
        .union(long_df)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(said, 256) AS turns_sha256",
            "bigint(length(learned)) AS loss_chars",
            "sha2(learned, 256) AS loss_sha256",
            "formatted_chars",
            "n_messages",
        )
    )


def verification_report(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Report each document's manifest digests and whether its row in ``copy_df`` verifies against the Merkle root."""
    manifest = build_manifest(docs)
    return (
        manifest.verify(copy_df)
        .withColumn("root", F.lit(manifest.root).cast("string"))
        .selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) AS proof_sha256",
            "folded_root",
            "verified",
        )
    )
