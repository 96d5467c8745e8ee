from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipatlas.llm import queries, remove_repeated_passages
from ipatlas.llm.kernels.deep_shallow import argsort_strings
from tests.llm import plain
from tests.llm.corpora import assert_preserves_other_columns, generate_text, read_rows
from tests.support.compare import assert_same_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def assert_matches_brute_force(spark, texts: list[str], window: int, **options) -> None:
    docs = list(enumerate(texts))
    cleaned_df = remove_repeated_passages(
        spark.createDataFrame(docs, DOCS_SCHEMA), window, **options
    )
    expected = [
        (doc_id, num_spans, kept_bytes)
        for doc_id, _, _, num_spans, kept_bytes in plain.remove_repeated_substrings(
            docs, window
        )
    ]
    assert_same_rows(
        cleaned_df.selectExpr("doc_id", "size(removed_spans)", "kept_bytes"), expected
    )


def test_report_matches_brute_force(spark, corpus):
    rows = plain.remove_repeated_substrings(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    expected = [(*row[:4], plain.sha256(row[4])) for row in rows]
    assert_same_rows(queries.repeated_passage_removal(spark, corpus), expected)


def test_removes_repeated_passages_in_known_example(spark):
    docs = [
        (1, "<abcdefghé>"),
        (2, "[abcdefghè]"),
        (3, "zzzzzzzzz"),
        (4, "yyyyyyyy"),
        (5, "abcd"),
        (6, "efgh"),
    ]
    cleaned_rows = (
        remove_repeated_passages(spark.createDataFrame(docs, DOCS_SCHEMA), window=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed_spans)) for row in cleaned_rows] == [
        [(1, 10)],
        [(1, 10)],
        [(0, 9)],
        [],
        [],
        [],
    ]
    assert bytes(cleaned_rows[0].kept_bytes) == b"<\xa9>"


@pytest.mark.parametrize("window", [8, 19, 70])
def test_handles_small_alphabet_with_variable_length_repeats(spark, window):
    rng = random.Random(window)
    base_strings = ["".join(rng.choices("ab\0", k=2 * window)) for _ in range(12)]
    substrings = (
        rng.choice(base_strings)[
            rng.randrange(window) : rng.randrange(window, 2 * window)
        ]
        for _ in range(150)
    )
    assert_matches_brute_force(
        spark,
        ["".join(parts) for parts in zip(substrings, substrings, substrings)],
        window,
    )


def test_splitting_skewed_anchors_preserves_matches(spark, nothing_fits):
    passage = generate_text(1, 28)
    texts = [
        generate_text(100 + i % 7, 40)[i:]
        + passage[: 150 + i % 60]
        + generate_text(200 + i % 9, 40)[: 3 * i]
        for i in range(80)
    ]
    assert_matches_brute_force(spark, texts, 200, route_limit=2)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.binary(max_size=3)), min_size=1, max_size=60
    ),
    st.integers(0, 90),
)
def test_deep_shallow_sort_matches_lexicographic_byte_order(parts, common_length):
    strings = [
        (bytes([head]) + b"x" * common_length + tail).ljust(96, b"\0")
        for head, tail in parts
    ]
    order = argsort_strings(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 96))
    assert sorted(order) == list(range(len(strings))) and [
        strings[index] for index in order
    ] == sorted(strings)


def test_preserves_other_columns(odd_docs):
    assert_preserves_other_columns(
        remove_repeated_passages(odd_docs), odd_docs, ["removed_spans", "kept_bytes"]
    )
