"""Corpus table readers and shared helpers for document operators.

Documents have an integer ``doc_id`` and a ``text``; both may be null or duplicated. Operators that add columns
preserve all input columns, except that a result column replaces an input column of the same name (case-insensitive).
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.llm.kernels.blocks import block_bounds

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 2 << 20
_BLOCK_ROWS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels`` or ``conversations`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(value: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, for use as a compact shuffle key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Return a hash key that is shared only by rows with the same id and text."""
    return digest(
        F.concat_ws(
            ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text_or_empty()
        )
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def apply_text_kernel(
    kernel: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply a kernel to ``text`` as an Arrow UDF. It receives UTF-8 bytes in size-bounded blocks, with nulls as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        bounds = block_bounds(texts, _BLOCK_BYTES, _BLOCK_ROWS)
        return pa.concat_arrays(
            [
                kernel(texts.slice(start, num_rows).to_pylist())
                for start, num_rows in bounds
            ]
        )

    # Mark as nondeterministic, or a filter on the result is pushed below the projection and the kernel runs twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        text_or_empty().cast("binary")
    )


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``filter_fn`` keeps with their original columns, ignoring any that it adds or replaces."""
    filtered = filter_fn(docs.select("doc_id", "text", F.struct("*").alias("document")))
    return filtered.select("document.*")


class TempColumns:
    """Manage temporary columns, prefixed so that they cannot collide with the input columns."""

    def __init__(self, docs: DataFrame):
        self._prefix = "_"
        while any(column.startswith(self._prefix) for column in docs.columns):
            self._prefix += "_"

    def name(self, name: str) -> str:
        return self._prefix + name

    def __getitem__(self, name: str) -> Column:
        return F.col(self.name(name))

    def add(self, docs: DataFrame, **columns: Column) -> DataFrame:
        return docs.withColumns(
            {self.name(name): column for name, column in columns.items()}
        )

    def join(
        self, docs: DataFrame, table: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table on the temporary column ``on``, adding its other columns as temporary columns.

        If the table is materialized, both sides are plain shuffles, so adaptive query execution can split skewed keys.
        """
        return docs.join(table.toDF(*map(self.name, table.columns)), self.name(on), how)

    def finish(self, docs: DataFrame, **results: Column) -> DataFrame:
        """Add the result columns and drop all temporary columns."""
        with_results = docs.withColumns(results) if results else docs
        return with_results.drop(
            *(column for column in docs.columns if column.startswith(self._prefix))
        )
