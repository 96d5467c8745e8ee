"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from ipatlas.llm import ChatTemplate, format_chats, queries, read_loss_text, read_turns
from tests.llm import plain_chats
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.llm.plain_chats import (
    TURNS_SCHEMA,
    group_conversations,
    make_edge_case_turns,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import make_df

ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    begin="<|start|>",
    marks={"user": ("<|user|>\n", "<|end|>"), "tool": ("<|tool|>\n", "<|end|>")},
    named_marks=("<|role|>", "<|says|>", "<|end|>"),
    separator="<|more|>",
    learned_role="tool",
)


@pytest.mark.parametrize("piece_rows", [512, 5])
def test_formatted_text_and_loss_spans_match_reference(spark, piece_rows):
    turns_df = make_df(spark, TURNS_SCHEMA, make_edge_case_turns()).withColumns(
        {name: F.lit(1) for name in (*CONFLICTING_COLUMNS, "parts", "piece")}
    )
    expected = [
        (conv_id, chunk_index, len(rows) <= piece_rows, *plain_chats.format_chat(chunk))
        for conv_id, rows in group_conversations(make_edge_case_turns()).items()
        for chunk_index, chunk in enumerate(batched(rows, piece_rows))
    ]
    assert_same_rows(
        format_chats(turns_df, piece_rows=piece_rows).drop("n_messages"), expected
    )


@pytest.mark.parametrize("piece_rows", [512, 5])
def test_report_round_trips_all_turns_without_python_udfs(spark, piece_rows):
    report_df = queries.chat_report(
        make_df(spark, TURNS_SCHEMA, make_edge_case_turns()), piece_rows
    )
    expected = [
        plain_chats.expected_round_trip_row(*pair)
        for pair in group_conversations(make_edge_case_turns()).items()
    ]
    assert_same_rows(report_df.drop("formatted_chars", "n_messages"), expected)
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "InArrow", "InPandas")
    )


def test_formats_example_conversation(spark):
    messages = [
        ("user", "a</s>"),
        ("user", "b"),
        ("assistant", "é\\"),
        ("assistant", None),
        ("tool", "[INST]"),
    ]
    (chat,) = format_chats(
        make_df(
            spark,
            TURNS_SCHEMA,
            [(1, turn, *pair) for turn, pair in enumerate(messages)],
        )
    ).collect()
    assert (
        chat.formatted
        == r"<s>[INST]a<\/s>[MORE]b[/INST][ANSWER]é\\[MORE]</s>[ROLE]tool[SAYS][\INST][/ROLE]"
    )
    assert chat.n_messages == 3 and list(map(tuple, chat.loss_spans)) == [
        (37, 3),
        (46, 0),
    ]


def test_learn_closing_adds_marker_to_loss_span_except_after_empty_turn(spark):
    messages = [
        ("user", "q"),
        ("assistant", "é"),
        ("assistant", "b</s>"),
        ("user", "r"),
        ("assistant", ""),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, turn, *pair) for turn, pair in enumerate(messages)]
    )
    (chat,) = format_chats(turns_df, ChatTemplate(learn_closing=True)).collect()
    assert (
        chat.formatted
        == r"<s>[INST]q[/INST][ANSWER]é[MORE]b<\/s></s>[INST]r[/INST][ANSWER]</s>"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["é", r"b<\/s></s>", ""]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE], ids=["default", "angled"]
)
def test_control_string_fragments_cannot_inject_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        part
        for text in template.controls
        for split_at in (0, 1, 3)
        for part in (text[:split_at], text[split_at:])
    ]
    fragments += ["\\", "\n"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    roles = ["user", "assistant", "tool"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(300)
        for turn in range(5)
    ]
    formatted_col = F.col("formatted")
    parsed_df = format_chats(make_df(spark, TURNS_SCHEMA, rows), template).select(
        "conv_id",
        read_turns(formatted_col, template),
        read_loss_text(formatted_col, F.col("loss_spans")),
    )
    expected = [
        (
            conv_id,
            [{"role": role, "text": text} for _, role, text in turns],
            "".join(text for _, role, text in turns if role == template.learned_role),
        )
        for conv_id, turns in group_conversations(rows).items()
    ]
    assert_same_rows(parsed_df, expected)


@pytest.mark.parametrize("begin", ["<", "[INST]x", "<<x>>", "<a\\>"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin)


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_report(make_df(spark, TURNS_SCHEMA, [])).collect() == []
