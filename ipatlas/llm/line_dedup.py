"""Deduplicate lines across documents to remove boilerplate such as menus and licenses. Runs no Python on executors."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, digest, let, row_key, text_or_empty
from ipatlas.storage import materialize_as_parquet

_WHITESPACE = " \t\n\x0b\f\r"
_ALL_KEPT = -1


def line_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return a compressed ``keep_bitmap`` for each document with dropped lines, keyed by ``row_key``.

    Line ``i`` is kept if bit ``i % 64`` of word ``i // 64`` is set. The bitmap is sparse: it stores only the words
    with a dropped line, in order, as ``word`` and ``bits``. See ``drop_shared_lines`` for the deduplication rule.

    Only line digests are shuffled. They are range-partitioned and sorted by document and position, so the first row
    for a line is the one to keep. To avoid skew, documents are first salted into buckets (``stripe``). Occurrences
    beyond the first ``min_documents`` documents in a bucket are certain to be dropped and retain their salt, so a
    line shared by every document never ends up in a single partition.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    num_salt_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trimmed_line = F.btrim(F.col("line"), F.lit(_WHITESPACE))
    lines_df = (
        docs.select("doc_id", row_key().alias("row_key"), _lines().alias("lines"))
        .select("doc_id", "row_key", F.posexplode("lines").alias("position", "line"))
        .filter(F.length(trimmed_line) >= min_length)
        .select(
            "doc_id",
            "row_key",
            "position",
            digest(_lower_ascii(trimmed_line)).alias("hash"),
        )
        .withColumn("stripe", F.pmod(F.xxhash64("doc_id"), F.lit(num_salt_buckets)) + 1)
    )
    sort_order = [F.desc_nulls_last("doc_id"), F.asc("position")]
    line_window = Window.partitionBy("hash", "stripe")
    doc_rank = F.dense_rank().over(line_window.orderBy(sort_order[0]))
    salted_df = lines_df.withColumn(
        "stripe", F.when(doc_rank > min_documents, F.col("stripe")).otherwise(0)
    )
    ranked_df = (
        salted_df.repartitionByRange("hash", "stripe")
        .sortWithinPartitions("hash", "stripe", *sort_order)
        .withColumn("place", doc_rank)
        .withColumn("documents", F.max("place").over(line_window))
    )
    return (
        ranked_df.filter(
            f"stripe > 0 OR (place > 1 AND documents >= {min_documents:d})"
        )
        .groupBy("row_key", F.expr("int(position div 64) AS word"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy("row_key")
        .agg(F.expr("sort_array(collect_list(struct(word, bits))) AS keep_bitmap"))
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped``, ``keep_bitmap`` and ``kept_text``, the text with shared lines removed.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of
    at least ``min_length`` code points that appears in at least ``min_documents`` documents is kept only in the
    document with the largest ``doc_id``, which retains all of its occurrences.

    A null or empty text counts as one empty line. Rows with the same ID count as one document, but each is returned
    with its own lines. Null IDs count as one document that sorts below all others. Each text, regardless of length,
    is split by a single task before its lines are distributed. Empty input returns no rows.
    """
    temp_cols = TempColumns(docs)
    bitmaps_df = materialize_as_parquet(
        line_keep_bitmaps(docs, min_length, min_documents), "line-bitmaps"
    )
    joined_df = temp_cols.join(
        temp_cols.add(docs, row_key=row_key()), bitmaps_df, "row_key"
    )
    bitmap = F.coalesce(
        temp_cols["keep_bitmap"],
        F.array().cast(bitmaps_df.schema["keep_bitmap"].dataType),
    )
    n_dropped = F.aggregate(
        bitmap,
        F.lit(0).cast("bigint"),
        lambda acc, word: acc + 64 - F.bit_count(word["bits"]),
    )
    kept_text = F.when(temp_cols["keep_bitmap"].isNull(), text_or_empty()).otherwise(
        _apply(temp_cols["keep_bitmap"])
    )
    n_lines = F.size(_lines()).cast("bigint")
    return temp_cols.finish(
        joined_df,
        n_lines=n_lines,
        n_dropped=n_dropped,
        keep_bitmap=bitmap,
        kept_text=kept_text,
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _apply(bitmap: Column) -> Column:
    all_kept = F.lit(_ALL_KEPT).cast("bigint")

    def expand_entry(entry: Column, index: Column) -> Column:
        gap = (
            entry["word"] - F.coalesce(F.get(bitmap, index - 1)["word"], F.lit(-1)) - 1
        )
        return F.array_append(F.array_repeat(all_kept, gap), entry["bits"])

    def filter_lines(dense_bitmap: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            return (
                F.bit_get(
                    F.coalesce(
                        F.get(dense_bitmap, F.shiftright(position, 6)), all_kept
                    ),
                    position % 64,
                )
                == 1
            )

        return F.filter(_lines(), is_kept)

    return F.array_join(
        let(F.flatten(F.transform(bitmap, expand_entry)), filter_lines), "\n"
    )
