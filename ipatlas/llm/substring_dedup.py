"""Exact substring deduplication across a corpus, using sparse suffix arrays with deep-shallow sorting.

Sorting every suffix would shuffle a full window of text per byte. Instead, only suffixes at anchors (see
``kernels.anchors``) that occur more than once are sorted, which still finds every duplicate. Identical documents
are detected by digest; all other duplicates are confirmed by byte comparison.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, digest, let, text_or_empty
from ipatlas.llm.kernels import anchors, deep_shallow
from ipatlas.storage import materialize_as_parquet

_ANCHORS_SCHEMA = "text_key BINARY, anchor BIGINT, start INT, size INT, lead INT, salt INT, known BOOLEAN, settled BOOLEAN"
_SPANS_SCHEMA = "text_key BINARY, start INT, size INT"
_WINDOWS_PER_PART = (32, 6, 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, route_limit: int = 20_000
) -> DataFrame:
    """Remove substrings that are duplicated in the corpus, adding ``removed_spans`` and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs at another
    position in any document, including overlapping positions. All occurrences are removed. Spans are maximal, with
    zero-based ``start`` and exclusive ``end`` offsets. They can split a character, so ``kept_bytes`` is binary. All
    segments of an anchor are sorted in one task, and anchors with more than ``route_limit`` segments are split
    first; this does not affect the result.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows lose all
    their text unless it is shorter than the window. A very long text is scanned for anchors by a single task, then
    sorted in segments like any other. Empty input returns an empty DataFrame.
    """
    if not 8 <= window <= 1 << 16:
        raise ValueError("window must be between 8 and 65536 bytes")
    segments = materialize_as_parquet(_pieces(docs, window), "pieces")
    confirmed_spans = segments.filter("settled").select("text_key", "start", "size")
    spans = confirmed_spans.unionByName(
        _find_duplicate_spans(
            segments.filter("NOT settled").drop("settled"), window, route_limit
        )
    )
    merged_spans = materialize_as_parquet(_merge_spans(spans), "repeated-spans")

    temp = TempColumns(docs)
    joined_df = temp.join(
        temp.add(docs, text_key=digest(text_or_empty())), merged_spans, "text_key"
    )
    starts, ends = (
        F.coalesce(temp[name], F.array().cast("ARRAY<INT>"))
        for name in ("starts", "ends")
    )
    removed_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return temp.finish(
        joined_df,
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(text_or_empty(), starts, ends),
    )


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Return candidate segments (repeated anchors) with their bytes, plus known duplicate spans marked ``settled``."""
    distinct_texts = (
        docs.filter(F.octet_length("text") >= window)
        .select(digest(F.col("text")).alias("text_key"), F.col("text").cast("binary"))
        .groupBy("text_key")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    )
    is_shared = F.col("known") | (
        F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    candidates = (
        distinct_texts.mapInArrow(
            partial(anchors.pieces, window=window), _ANCHORS_SCHEMA
        )
        .withColumn("shared", is_shared)
        .filter("shared")
        .groupBy("text_key")
        .agg(
            F.collect_list(
                F.struct("anchor", "start", "size", "lead", "settled")
            ).alias("pieces")
        )
    )
    full_span_sql = "named_struct('anchor', 0L, 'start', 0, 'size', length(text), 'lead', 0, 'settled', true)"
    segments_sql = f"concat(coalesce(pieces, array()), IF(copies > 1, array({full_span_sql}), array()))"
    extract_sql = "named_struct('piece', p, 'bytes', IF(p.settled, NULL, substring(whole, p.start + 1, p.size)))"
    return (
        distinct_texts.join(candidates, "text_key", "left")
        .selectExpr(
            "text_key",
            f"inline(transform(array(text), whole -> transform({segments_sql}, p -> {extract_sql}))[0])",
        )
        .selectExpr("text_key", "piece.*", "bytes")
        .withColumnRenamed("anchor", "route")
    )


def _find_duplicate_spans(
    segments: DataFrame, window: int, route_limit: int
) -> DataFrame:
    """Find duplicate spans within the segments. Identical windows always share the partition key ``route``."""
    span_dfs, unskewed_dfs = [], []
    for windows_per_part in _WINDOWS_PER_PART:
        hot_keys = materialize_as_parquet(
            segments.groupBy("route").count().filter(F.col("count") > route_limit),
            "crowded-routes",
        )
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(segments.join(hot_keys, "route", "left_anti"))
        duplicate_spans, distinct_segments = _deduplicate_segments(
            segments.join(hot_keys, "route", "left_semi")
        )
        span_dfs.append(duplicate_spans)
        segments = materialize_as_parquet(
            _split_segments(distinct_segments, window, windows_per_part), "split-pieces"
        )
    else:
        duplicate_spans, segments = _deduplicate_segments(segments)
        span_dfs.append(duplicate_spans)
    partitioned_df = (
        reduce(DataFrame.unionByName, unskewed_dfs, segments)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    matched_spans = partitioned_df.mapInArrow(
        partial(deep_shallow.find_repeated_spans, window=window), _SPANS_SCHEMA
    )
    return reduce(DataFrame.unionByName, span_dfs, matched_spans)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all segments that have an exact duplicate, and the deduplicated segments."""
    dedup_keys = ["route", "lead", "size", "bytes"]
    grouped_df = segments.groupBy(*dedup_keys).agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start")).alias("one")
    )
    distinct_segments = materialize_as_parquet(grouped_df, "distinct-pieces")
    duplicate_spans = segments.join(
        distinct_segments.filter("copies > 1"), dedup_keys, "left_semi"
    ).select("text_key", "start", "size")
    return duplicate_spans, distinct_segments.select("one.*", *dedup_keys)


def _split_segments(
    segments: DataFrame, window: int, windows_per_part: int
) -> DataFrame:
    """Split segments into parts of at most ``windows_per_part`` windows, bucketed by offset from the anchor.

    All windows in a part contain a long common substring, which is hashed into the new ``route``. Bucket boundaries
    are the same for every segment, so identical windows stay co-partitioned, while the different contexts around a
    shared passage are spread across keys.
    """
    min_offset = f"(lead - (size - {window}))"
    parts = segments.selectExpr(
        "*",
        f"explode(sequence({min_offset} div {windows_per_part}, lead div {windows_per_part})) AS part",
    )
    lower_bound = f"int(part * {windows_per_part})"
    upper_bound = f"int(part * {windows_per_part} + {windows_per_part - 1})"
    first_offset = f"least({upper_bound}, lead)"
    last_offset = f"greatest({lower_bound}, {min_offset})"
    size = f"{first_offset} - {last_offset} + {window}"
    common_substring = f"substring(bytes, lead - {lower_bound} + 1, {max(window - windows_per_part + 1, 0)})"
    return parts.selectExpr(
        "text_key",
        f"xxhash64(route, part, {common_substring}) AS route",
        f"start + lead - {first_offset} AS start",
        f"{size} AS size",
        f"{first_offset} AS lead",
        f"substring(bytes, lead - {first_offset} + 1, {size}) AS bytes",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    return (
        spans.groupBy("text_key")
        .agg(
            F.expr("sort_array(collect_list(start)) AS s"),
            F.expr("sort_array(collect_list(start + size)) AS e"),
        )
        .selectExpr("text_key", "struct(s, e) AS sorted")
        .select("text_key", let(F.col("sorted"), _complement_spans).alias("merged"))
        .select("text_key", "merged.*")
    )


def _complement_spans(spans: Column) -> Column:
    starts = F.filter(
        spans["s"],
        lambda start, i: F.coalesce(start > F.get(spans["e"], i - 1), F.lit(True)),
    )
    ends = F.filter(
        spans["e"],
        lambda end, i: F.coalesce(end < F.get(spans["s"], i + 1), F.lit(True)),
    )
    return F.struct(starts.alias("starts"), ends.alias("ends"))


def _remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    def extract_gaps(text_bytes: Column) -> Column:
        gap_starts = F.array_prepend(ends, F.lit(0))
        gap_ends = F.array_append(starts, F.length(text_bytes))
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return F.array_join(let(text.cast("binary"), extract_gaps), "").cast("binary")
