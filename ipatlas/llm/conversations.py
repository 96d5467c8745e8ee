"""Shared helpers for conversation operators: turn ordering and chunking of long conversations.

A turns table has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored regardless of name. A null
role or text is treated as empty, and all rows with a null id form one conversation. Rows are ordered by turn (nulls
first), then by role and text. Duplicate rows are preserved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import text_or_empty
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.ordering import add_row_numbers

CHUNK_ROWS = 512

_SORT_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class Conversations:
    """Turns split into ``short`` conversations, which fit in one chunk, and ``long`` ones, if there are any.

    Rows of long conversations also have a zero-based ``position``, a chunk index (``piece``), the conversation's
    ``n_rows``, and its id wrapped in the ``conversation`` struct, which serves as a null-safe join key.
    """

    short: DataFrame
    long: DataFrame | None
    most_pieces: int

    @classmethod
    def cut(cls, turns: DataFrame, piece_rows: int) -> Conversations:
        """Split conversations by length. Long ones are sorted and numbered in parallel, even if all rows are equal."""
        if piece_rows < 2:
            raise ValueError("a piece must hold at least two rows")
        rows = turns.select(
            "conv_id",
            F.struct("conv_id").alias("conversation"),
            F.col("turn").cast("bigint").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        sizes = turns.groupBy("conv_id").count().filter(F.col("count") > piece_rows)
        sizes = sizes.selectExpr("struct(conv_id) AS conversation", "count AS n_rows")
        long_lookup = LookupTable.stored(sizes, longest="max(n_rows)")
        if long_lookup.stats["longest"] is None:
            return cls(rows, None, 1)

        long_rows = long_lookup.attach(
            rows.withColumn("origin", F.spark_partition_id()),
            ["conversation"],
            how="inner",
        )
        numbered = add_row_numbers(
            long_rows, ["conv_id", *_SORT_COLUMNS, "origin"], "row"
        )
        first_rows = LookupTable.stored(
            numbered.groupBy("conversation").agg(F.min("row").alias("first_row"))
        )
        chunked = first_rows.attach(numbered, ["conversation"]).selectExpr(
            "* EXCEPT (origin, row, first_row)",
            "row - first_row AS position",
            f"(row - first_row) DIV {piece_rows:d} AS piece",
        )
        max_chunks = (long_lookup.stats["longest"] - 1) // piece_rows + 1
        return cls(
            long_lookup.attach(rows, ["conversation"], how="left_anti"),
            chunked,
            max_chunks,
        )


def collect_turns(
    rows: DataFrame, group_columns: list[str], *extra_columns: str
) -> DataFrame:
    """Return one row per chunk, with its turns and their ``extra_columns`` in the sorted array ``rows``."""
    return rows.groupBy(*group_columns).agg(
        F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, *extra_columns))).alias(
            "rows"
        )
    )


def collect_short_conversations(conversations: Conversations) -> DataFrame:
    """Collect each short conversation into a single chunk."""
    return collect_turns(conversations.short, ["conv_id"]).selectExpr(
        "*", "0L AS piece"
    )
