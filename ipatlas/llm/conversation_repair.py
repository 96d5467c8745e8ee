"""Repair conversations so that user and assistant turns alternate, using minimum-cost edits and an audit trail."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.conversations import (
    CHUNK_ROWS,
    Conversations,
    collect_turns,
    collect_short_conversations,
)
from ipatlas.llm.corpus import WORD_PATTERN, digest
from ipatlas.llm.kernels import edit_paths
from ipatlas.llm.kernels.edit_paths import (
    CLOSED,
    MUST_GO,
    OTHER_ROLE,
    START,
    THE_END,
    EditCosts,
    EditPathSolver,
)
from ipatlas.operators.joins import LookupTable
from ipatlas.storage import materialize_as_parquet

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_SENTENCE_END = r"[.!?][\x20\x09-\x0D]*+\z"
_FULL_PATH_ENDPOINTS = (f"{START} AS source", f"{CLOSED} AS target")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Edit each conversation until it is empty, or an optional system turn followed by user/assistant pairs.

    Roles are identified by their first letter. A row's fault is the first that applies: ``blank`` (only ASCII
    whitespace), ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). The edit operations are Keep, Rerole, Delete (required for blank and duplicate rows) and Insert (an empty
    turn). The audit string lists their initials. Ties on cost go to the repair whose audit string sorts first.

    Returns one row per ``conv_id`` and chunk (``piece``) with the repaired ``turns`` (role, text), their ``audit`` and
    ``cost``, and counts of each fault type, skipped turn numbers (``gaps``) and ``illegal`` role transitions.
    ``is_whole`` is true for conversations of up to ``piece_rows`` rows. Longer ones are repaired across multiple tasks
    with the same result: sum the counts over their chunks, and concatenate the audits and turns in chunk order.

    Python workers receive one character per row and never the text, so texts can be any length as long as a chunk
    fits in a Spark row. See the ``conversations`` module for how nulls, ties, duplicates and extra columns are
    handled. Empty input returns no rows.
    """
    conversations = Conversations.cut(turns, piece_rows)
    solver = EditPathSolver(costs)
    repaired = _repair_chunks(
        _prepare_short_chunks(conversations).selectExpr("*", *_FULL_PATH_ENDPOINTS),
        solver,
    )
    if conversations.long is None:
        return repaired
    chunks = materialize_as_parquet(
        _prepare_long_chunks(conversations.long, piece_rows), "conversation-pieces"
    )
    boundaries = _compute_boundary_states(
        chunks, solver, conversations.most_pieces, fan_in=piece_rows
    )
    return repaired.unionByName(
        _repair_chunks(
            chunks.join(boundaries, ["conversation", "piece"]), solver, is_whole=False
        )
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to one row per turn. Turn numbers increase, with gaps between chunks."""
    exploded = repaired.selectExpr(
        "conv_id", "piece", "posexplode(turns) AS (place, said)"
    )
    return exploded.selectExpr(
        "conv_id", "shiftleft(piece, 32) + place AS turn", "said.role", "said.text"
    )


def _prepare_short_chunks(conversations: Conversations) -> DataFrame:
    chunks = collect_short_conversations(conversations).selectExpr(
        "*", "transform(rows, row -> (row.text, row.role)) AS said"
    )
    return _detect_faults(
        chunks.selectExpr(
            "* EXCEPT (said)",
            "transform(said, (words, index) -> array_position(said, words) <= index) AS repeats",
            "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS row_before",
            "true AS is_last",
        )
    )


def _prepare_long_chunks(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Build chunks with the cross-chunk context they need: per-row duplicate flags and the preceding row."""
    hashed = rows.withColumn("said", digest(F.col("text")))
    dedup_keys = ["conversation", "role", "said"]
    first_positions = LookupTable.stored(
        hashed.groupBy(*dedup_keys).agg(F.min("position").alias("first_said"))
    )
    flagged = first_positions.attach(hashed, dedup_keys).selectExpr(
        "*", "position > first_said AS is_repeat"
    )
    last_rows = rows.filter(f"(position + 1) % {piece_rows:d} = 0")
    previous_rows = last_rows.selectExpr(
        "conversation", "piece + 1 AS piece", "struct(turn, role) AS row_before"
    )
    chunks = collect_turns(flagged, ["conversation", "piece", "n_rows"], "is_repeat")
    return _detect_faults(
        chunks.join(previous_rows, ["conversation", "piece"], "left").selectExpr(
            "* EXCEPT (n_rows)",
            "conversation.conv_id",
            "rows.is_repeat AS repeats",
            f"(piece + 1) * {piece_rows:d} >= n_rows AS is_last",
        )
    )


def _detect_faults(chunks: DataFrame) -> DataFrame:
    """Add each row's fault and ``spelling``, a one-character-per-row encoding that is all the solver needs."""
    fault_sql = f"""CASE WHEN NOT row.text RLIKE r'{WORD_PATTERN}' THEN 'blank'
                     WHEN is_repeat THEN 'duplicate'
                     WHEN NOT row.text RLIKE r'{_SENTENCE_END}' THEN 'truncated' END"""
    role_sql = (
        f"IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), '{OTHER_ROLE}')"
    )
    symbol_sql = f"CASE WHEN fault IS NULL THEN {role_sql} WHEN fault = 'truncated' THEN upper({role_sql}) ELSE '{MUST_GO}' END"
    encoding_sql = f"array_join(zip_with(rows, faults, (row, fault) -> {symbol_sql}), '') || IF(is_last, '{THE_END}', '')"
    with_faults = chunks.selectExpr(
        "* EXCEPT (repeats)",
        f"zip_with(rows, repeats, (row, is_repeat) -> {fault_sql}) AS faults",
    )
    return with_faults.selectExpr("*", f"{encoding_sql} AS spelling")


def _compute_boundary_states(
    chunks: DataFrame, solver: EditPathSolver, max_chunks: int, fan_in: int
) -> DataFrame:
    """Return each chunk's ``source`` and ``target`` states on the optimal edit path of its conversation.

    A tree reduction merges ``fan_in`` adjacent summaries at a time until each conversation has one. The path is then
    split top-down, so no task holds more than ``fan_in`` summaries of a conversation at once.
    """
    join_keys, levels = ["conversation", "piece"], []
    nodes = chunks.select(
        *join_keys,
        _call_arrow_udf(solver.summaries, edit_paths.EDGES_TYPE, "spelling").alias(
            "edges"
        ),
    )
    while fan_in ** len(levels) < max_chunks:
        groups = nodes.groupBy(
            "conversation", F.expr(f"piece DIV {fan_in:d} AS parent")
        )
        groups = groups.agg(
            F.expr("sort_array(collect_list(struct(piece, edges))).edges AS run")
        )
        levels.append(
            materialize_as_parquet(
                groups.withColumnRenamed("parent", "piece"), "repair-summaries"
            )
        )
        nodes = levels[-1].select(
            *join_keys,
            _call_arrow_udf(
                edit_paths.merge_summaries, edit_paths.EDGES_TYPE, "run"
            ).alias("edges"),
        )

    boundaries = levels[-1].selectExpr(*join_keys, *_FULL_PATH_ENDPOINTS)
    for groups in reversed(levels):
        subpaths = F.posexplode(
            _call_arrow_udf(
                edit_paths.split_path,
                edit_paths.BOUNDARIES_TYPE,
                "run",
                "source",
                "target",
            )
        )
        children = groups.join(boundaries, join_keys).select(*join_keys, subpaths)
        boundaries = children.selectExpr(
            "conversation", f"piece * {fan_in:d} + pos AS piece", "col.*"
        )
    return boundaries


def _repair_chunks(
    chunks: DataFrame, solver: EditPathSolver, is_whole: bool = True
) -> DataFrame:
    def lag_sql(field: str) -> str:
        return f"IF(index = 0, row_before.{field}, rows[index - 1].{field})"

    def sum_sql(row_sql: str) -> str:
        return f"aggregate(transform(rows, (row, index) -> {row_sql}), 0L, (sum, n) -> sum + coalesce(n, 0))"

    transition_sql = f"left({lag_sql('role')}, 1) || left(row.role, 1)"
    is_illegal_sql = f"int({transition_sql} NOT IN ('su', 'ua', 'au'))"
    gap_sql = f"greatest(row.turn - {lag_sql('turn')} - 1, 0)"
    turn_sql = """named_struct('role', coalesce(turn.role, get(rows, turn.row).role),
                           'text', coalesce(get(rows, turn.row).text, ''))"""
    return chunks.withColumn(
        "edits",
        _call_arrow_udf(
            solver.edits, edit_paths.EDITS_TYPE, "spelling", "source", "target"
        ),
    ).selectExpr(
        "conv_id",
        "piece",
        f"{is_whole} AS is_whole",
        f"{sum_sql(gap_sql)} AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"{sum_sql(is_illegal_sql)} AS illegal",
        "edits.cost",
        "edits.audit",
        f"transform(edits.turns, turn -> {turn_sql}) AS turns",
    )


def _call_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return F.arrow_udf(apply, return_type)(*columns)
