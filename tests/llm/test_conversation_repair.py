"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ipatlas.llm import EditCosts, queries, repair_conversations, repaired_turns
from ipatlas.llm.conversations import Conversations
from ipatlas.llm.kernels.edit_paths import (
    CLOSED,
    START,
    EditPathSolver,
    LayeredGraph,
    build_row_layer,
)
from tests.llm import plain_chats
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.llm.plain_chats import (
    TURNS_SCHEMA,
    group_conversations,
    make_edge_case_turns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}


def parse_turn_spec(spec: str) -> list[tuple]:
    def make_text(index: int, kind: str) -> str:
        return "" if kind == "-" else str(index) + "." * kind.islower()

    return [
        (index, ROLES[kind.lower()], make_text(index, kind))
        for index, kind in enumerate(spec)
    ]


def solve_repairs(specs: list[str], costs: EditCosts) -> list[tuple]:
    boundary_states = (pa.array([state] * len(specs)) for state in (START, CLOSED))
    solutions = EditPathSolver(costs).edits(
        pa.array([spec + "$" for spec in specs]), *boundary_states
    )
    return [(edits["cost"], edits["audit"]) for edits in solutions.to_pylist()]


@pytest.mark.parametrize("piece_rows", [512, 7, 2])
def test_report_matches_reference_for_any_chunk_size(spark, piece_rows):
    turns_df = make_df(spark, TURNS_SCHEMA, make_edge_case_turns()).withColumns(
        {name: F.lit(1) for name in (*CONFLICTING_COLUMNS, "rows", "piece")}
    )
    expected = [
        plain_chats.expected_repair_row(*pair)
        for pair in (group_conversations(make_edge_case_turns()) | {999: []}).items()
    ]
    known_ids_df = make_df(spark, "conv_id BIGINT", [(999,), (999,), (1,), (None,)])
    assert_same_rows(
        queries.repair_report(turns_df, known_ids_df, piece_rows), expected
    )


def test_repairs_example_conversation(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
        ("user", "So"),
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 2 * turn, *pair) for turn, pair in enumerate(messages)],
    )
    (repaired,) = repair_conversations(turns_df).collect()
    assert repaired[3:-1] == (4, 0, 1, 1, 3, 14, "IKKDRD")
    expected = [("user", ""), *messages[:2], ("assistant", "Because.")]
    assert list(map(tuple, repaired.turns)) == expected
    chunked_result_df = repaired_turns(repair_conversations(turns_df, piece_rows=3))
    assert (
        collect_rows(chunked_result_df.orderBy("turn").select("role", "text"))
        == expected
    )


@pytest.mark.parametrize("costs", [(3, 4, 3, 3), (1, 1, 1, 0), (5, 9, 1, 2)])
def test_solver_minimizes_cost_and_breaks_ties_lexicographically(costs):
    specs = [
        "".join(kinds)
        for length in range(3)
        for kinds in product("suaxSA-", repeat=length)
    ]
    specs += ["sua", "aau", "s-U", "ssa"]
    expected = [
        plain_chats.repair_by_enumeration(parse_turn_spec(spec), costs)[:2]
        for spec in specs
    ]
    assert solve_repairs(specs, EditCosts(*costs)) == expected


def test_tie_breaking_handles_audits_wider_than_64_bits():
    rng = random.Random(1)
    specs = ["".join(rng.choices("uuaasxUA-", k=150)) for _ in range(10)] + ["u" * 301]
    expected = [
        plain_chats.repair_by_search(parse_turn_spec(spec))[:2] for spec in specs
    ]
    assert solve_repairs(specs, EditCosts()) == expected


def test_weight_encodes_cost_followed_by_zero_padded_audit():
    graph = LayeredGraph([build_row_layer(kind, EditCosts()) for kind in "a-$"])
    assert f"{graph.least_weights(CLOSED)[START]:o}" == "7" + "231" + "000"


def test_identical_rows_are_numbered_across_multiple_tasks(spark, nothing_fits):
    turns_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "1L AS conv_id", "0 AS turn", "'user' role", "'Hi.' text"
    )
    long_conversations_df = Conversations.cut(turns_df, piece_rows=100).long
    assert_same_rows(
        long_conversations_df.groupBy("piece").agg(F.countDistinct("position")),
        [(chunk_index, 100) for chunk_index in range(40)],
    )

    audits = defaultdict(str)
    for chunk in (
        repair_conversations(turns_df, piece_rows=100).orderBy("piece").collect()
    ):
        assert not chunk.is_whole and len(chunk.audit) <= 101
        audits[chunk.conv_id] += chunk.audit
    assert audits == {1: "K" + "D" * 3999 + "I"}


def test_empty_input_returns_no_rows_and_invalid_parameters_raise(spark):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    assert queries.repair_report(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="two rows"):
        repair_conversations(empty_df, piece_rows=1)
