from __future__ import annotations

import random

import pytest

from ipatlas.llm import drop_shared_lines, line_keep_bitmaps, queries
from tests.llm import plain
from tests.llm.corpora import assert_preserves_other_columns, read_rows, run_sql
from tests.support.compare import assert_same_rows, get_physical_plan

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_report_matches_reference(spark, corpus):
    rows = plain.remove_shared_lines(read_rows(corpus, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.shared_line_removal(spark, corpus),
        [(*row[:3], plain.sha256(row[3])) for row in rows],
    )


def test_report_matches_sql(spark, corpus):
    assert_same_rows(
        queries.shared_line_removal(spark, corpus),
        run_sql(corpus, queries.SHARED_LINE_REMOVAL_SQL),
    )


def test_drops_shared_lines_in_known_example(spark):
    docs = [
        (1, "Menu\nÉa\nx\nmenu"),
        (2, "\t menu\r\néa\nx"),
        (3, "MENU\nx\nÉA\nmenu"),
        (4, None),
    ]
    cleaned_df = drop_shared_lines(
        spark.createDataFrame(docs, DOCS_SCHEMA), min_length=2
    ).select(*RESULT_COLUMNS)
    assert_same_rows(
        cleaned_df,
        [(1, 4, 2, "Éa\nx"), (2, 3, 1, "éa\nx"), (3, 4, 0, docs[2][1]), (4, 1, 0, "")],
    )


@pytest.mark.parametrize("min_documents", [1, 3, 30])
def test_matches_reference_with_skewed_line_frequencies(spark, min_documents):
    rng = random.Random(min_documents)
    lines_per_doc = [
        [f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(150))]
        for _ in range(90)
    ]
    docs = [
        (None if index < 2 else index // 2, "\n".join(lines))
        for index, lines in enumerate(lines_per_doc)
    ]
    cleaned_df = drop_shared_lines(
        spark.createDataFrame(docs, DOCS_SCHEMA), 1, min_documents
    )
    assert_same_rows(
        cleaned_df.select(*RESULT_COLUMNS),
        plain.remove_shared_lines(docs, 1, min_documents),
    )


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    long_text = "\n".join(
        "shared" if index in (63, 200) else "" for index in range(1000)
    )
    docs_df = spark.createDataFrame([(1, long_text), (2, "shared")], DOCS_SCHEMA)
    bitmaps_df = line_keep_bitmaps(docs_df, 1, 2)
    assert [list(map(tuple, row.keep_bitmap)) for row in bitmaps_df.collect()] == [
        [(0, 2**63 - 1), (3, ~(1 << 8))]
    ]
    assert "rangepartitioning" in get_physical_plan(
        bitmaps_df
    ) and "Python" not in get_physical_plan(bitmaps_df)
    assert (
        drop_shared_lines(docs_df, 1, 2).filter("doc_id = 1").first().kept_text
        == "\n" * 997
    )


def test_preserves_other_columns(odd_docs):
    added_columns = ["n_lines", "n_dropped", "keep_bitmap", "kept_text"]
    assert_preserves_other_columns(drop_shared_lines(odd_docs), odd_docs, added_columns)
