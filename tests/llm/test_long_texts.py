"""Tests that operators process a synthetic text larger than any block without truncating it."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from ipatlas.llm import queries
from ipatlas.llm.kernels.blocks import STRETCH_BYTES
from ipatlas.llm.kernels.statistics import document_statistics
from ipatlas.llm.kernels.svm import ngram_features
from ipatlas.llm.kernels.units import Splitter
from tests.llm import plain
from tests.llm.corpora import generate_text, write_corpus
from tests.support.compare import assert_same_rows

SHARED_SUFFIX = generate_text(9, 60)
LONG_TEXT = (
    "\n".join(
        f"{index:x}{'long' * 12} the{index} " * 3 + "." for index in range(15_000)
    )
    + f"\n{SHARED_SUFFIX}"
)
DOCS = [
    (1, LONG_TEXT),
    (2, f"{generate_text(2, 60)}!\n{SHARED_SUFFIX}"),
    (3, f"{generate_text(3, 60)}?\n{SHARED_SUFFIX}"),
    (5, generate_text(5, 60)),
]
ITEMS = [(1, " ".join(SHARED_SUFFIX.split()[-12:]))]


@pytest.fixture(scope="module")
def long_corpus(tmp_path_factory) -> str:
    assert len(LONG_TEXT) > STRETCH_BYTES
    return write_corpus(
        tmp_path_factory.mktemp("long"),
        [(*doc, "en", "web") for doc in DOCS],
        ITEMS,
        [(2, 1), (5, 0)],
    )


def test_reports_include_end_of_long_text(spark, long_corpus):
    def run_report(query, *columns: str):
        return query(spark, long_corpus).select("doc_id", *columns)

    expected_hits = [
        (doc_id, n_words, len(hits))
        for doc_id, n_words, hits, _ in plain.find_benchmark_hits(DOCS, ITEMS)
    ]
    assert_same_rows(
        run_report(queries.benchmark_overlap, "n_words", "n_hit"), expected_hits
    )
    expected_counts = [
        (doc_id, *plain.compute_rule_counts(text)[:2]) for doc_id, text in DOCS
    ]
    assert_same_rows(
        run_report(queries.quality_rule_verdicts, "n_words", "word_chars"),
        expected_counts,
    )
    scores_df = queries.language_model_scores(spark, long_corpus)
    assert_same_rows(
        scores_df.drop("score", "bits_per_byte"), plain.compute_unigram_scores(DOCS)
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, long_corpus),
        plain.compute_simhash_rows(DOCS),
    )
    assert_same_rows(
        run_report(queries.shared_line_removal, "n_dropped"),
        [(1, 5), (2, 5), (3, 0), (5, 0)],
    )
    expected_removed = [
        (doc_id, (doc_id != 5) * (1 + len(SHARED_SUFFIX.encode())))
        for doc_id, _ in DOCS
    ]
    assert_same_rows(
        run_report(queries.repeated_passage_removal, "n_removed"), expected_removed
    )
    assert run_report(queries.quality_predictions, "score").filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(DOCS)


def test_pipeline_stages_do_not_truncate_long_text(spark, long_corpus):
    docs_df = spark.read.parquet(f"{long_corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        texts = {
            text
            for (text,) in stage(spark, docs_df, long_corpus)
            .filter("doc_id = 1")
            .select("text")
            .collect()
        }
        assert texts == (set() if name == "decontamination" else {LONG_TEXT})


def split_into_blocks(texts: list[bytes]) -> None:
    batch = pa.record_batch(
        {
            "row": [0],
            "doc_id": [0],
            "trained_on": [True],
            "text": pa.array(texts).cast("string"),
        }
    )
    for _ in Splitter(block_tokens=1).split_blocks([batch]):
        pass


@pytest.mark.parametrize(
    "kernel", [ngram_features, document_statistics, split_into_blocks]
)
def test_memory_overhead_does_not_grow_with_text_length(kernel):
    def measure_peak_memory(num_chunks: int) -> int:
        text = (generate_text(1, 1000).encode() * 400)[:STRETCH_BYTES].rpartition(b" ")[
            0
        ] * num_chunks
        tracemalloc.start()
        try:
            kernel([text])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6) < 1.2 * measure_peak_memory(2)
