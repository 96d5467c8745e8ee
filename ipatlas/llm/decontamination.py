"""Detect evaluation benchmark passages in training documents using Wu-Manber search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, digest, apply_text_kernel, text_or_empty
from ipatlas.llm.kernels.wu_manber import WuManberMatcher
from ipatlas.storage import materialize_as_parquet

_HITS_TYPE = "STRUCT<n_words: BIGINT, hit_words: ARRAY<INT>, item_ids: ARRAY<STRING>>"
_SET_COLUMNS = ("hit_words", "item_ids")
_ITEM_OVERHEAD_BYTES = 64


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slice_bytes: int = 8 << 20
) -> DataFrame:
    """Mark where each document matches ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item with fewer words
    is treated as a single window. Adds ``n_words``, ``hit_words`` (zero-based positions of the words inside a match),
    ``item_ids`` (sorted, as strings) and ``contaminated``.

    Each task holds the match tables for at most ``slice_bytes`` of items plus one item. A benchmark that fits in one
    slice needs no shuffle. A larger one gives the same result but costs a scan per additional slice (only the hits are
    materialized) and one join. Windows shared by many items cost no more to find than others. A text over 2 MiB is
    searched whole, in its own block.

    Null or empty texts in either table have no words and match nothing. Duplicate documents are preserved, items with
    the same id count as one, and a null item id is treated as the empty string. An empty benchmark flags nothing.
    """
    if not 1 <= window <= 255:
        raise ValueError("window must be between 1 and 255 words")
    temp = TempColumns(docs)
    matchers = (
        WuManberMatcher(*items, window) for items in _slices(benchmark, slice_bytes)
    )
    marked = temp.add(docs, hits=apply_text_kernel(next(matchers), _HITS_TYPE))
    results = {field: temp["hits"][field] for field in ("n_words", *_SET_COLUMNS)}
    if extra_hits := [_materialize_hits(docs, matcher) for matcher in matchers]:
        aggregations = (
            F.flatten(F.collect_set(field)).alias(field) for field in _SET_COLUMNS
        )
        merged_hits = materialize_as_parquet(
            reduce(DataFrame.union, extra_hits).groupBy("text_key").agg(*aggregations),
            "benchmark-hits",
        )
        marked = temp.join(
            temp.add(marked, text_key=digest(text_or_empty())), merged_hits, "text_key"
        )
        for field in _SET_COLUMNS:
            results[field] = F.coalesce(
                F.array_sort(F.array_union(results[field], temp[field])), results[field]
            )
    return temp.finish(marked, **results, contaminated=F.size(results["hit_words"]) > 0)


def _materialize_hits(docs: DataFrame, matcher: WuManberMatcher) -> DataFrame:
    hits = docs.select(
        digest(text_or_empty()).alias("text_key"),
        apply_text_kernel(matcher, _HITS_TYPE).alias("hits"),
    )
    return materialize_as_parquet(
        hits.filter("size(hits.hit_words) > 0").select("text_key", "hits.*"),
        "slice-hits",
    )


def _slices(
    benchmark: DataFrame, slice_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Yield the benchmark items in size-bounded slices, or one empty slice if there are no items."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")),
        text_or_empty().cast("binary"),
    )
    item_ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if size >= slice_bytes:
            yield item_ids, texts
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size += len(text) + _ITEM_OVERHEAD_BYTES
    yield item_ids, texts
