from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ipatlas.llm import fit_language_model, identify_language, queries
from ipatlas.llm.kernels import svm
from tests.llm import plain
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_same_rows

DOCS_SCHEMA = "text STRING, lang STRING"

# Synthetic languages. The first three differ by a single syllable.
SYLLABLES = {
    "da": "sk je ol øn",
    "no": "sk je ol ei",
    "sv": "sk je ol än",
    "it": "zi gl io ce",
    "xx": "qw xh kk ü",
}


def test_identifies_language_of_held_out_documents(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    held_out_df = (
        queries.language_predictions(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    report_df = queries.language_predictions(spark, corpus)
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, plain.in_fold(doc_id, 4, 2), not any(map(str.isalpha, text or "")))
        for doc_id, text in docs
    ]
    assert_same_rows(
        report_df.selectExpr("doc_id", "held_out", "lang_pred = 'und'"), expected
    )
    assert all(0 <= row.score <= 1 for row in report_df.collect())


def test_distinguishes_similar_languages_within_family(spark):
    def make_labeled_df(seeds: range):
        rows = [
            (generate_text(seed, 40, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for seed in seeds
        ]
        return spark.createDataFrame(rows, DOCS_SCHEMA)

    model = fit_language_model(make_labeled_df(range(60)), max_examples=150)
    assert [list(model.languages[family]) for family in model.families] == [
        ["da", "no", "sv"],
        ["it"],
        ["xx"],
    ]
    assert len(model.pair_weights) == 3
    assert (
        identify_language(make_labeled_df(range(100, 120)), model)
        .filter("lang_pred != lang OR lang_score < 0.8")
        .isEmpty()
    )


def test_handles_no_usable_labels_and_single_language(spark, odd_docs):
    unusable_df = spark.createDataFrame([("a", None), ("1", "en")], DOCS_SCHEMA)
    undetermined_df = identify_language(odd_docs, fit_language_model(unusable_df))
    assert_same_rows(
        undetermined_df.select("lang_pred", "lang_score").distinct(), [("und", 0.0)]
    )
    identified_df = identify_language(
        odd_docs, fit_language_model(spark.createDataFrame([("a", "en")], DOCS_SCHEMA))
    )
    assert_same_rows(
        identified_df.select("lang_pred", "lang_score").distinct(),
        [("und", 0.0), ("en", 1.0)],
    )
    assert_preserves_other_columns(identified_df, odd_docs, ["lang_pred", "lang_score"])


def reference_features(text: str) -> np.ndarray:
    padded = (
        b" "
        + bytes(32 if 9 <= byte <= 13 else byte for byte in text.encode().lower())
        + b" "
    )
    ngrams = [
        padded[start : start + size]
        for size in (2, 3)
        for start in range(len(padded) - size + 1)
    ]
    counts = Counter(
        (int.from_bytes(ngram, "little") | len(ngram) << 24) * 0x9E3779B1 % 2**32 >> 20
        for ngram in ngrams
    )
    return np.array(
        [(counts[bucket] / len(ngrams)) ** 0.5 for bucket in range(4096)] + [1]
    )


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 1000])
def test_ngram_features_match_reference_for_any_chunk_size(monkeypatch, stretch_bytes):
    monkeypatch.setattr(svm, "STRETCH_BYTES", stretch_bytes)
    texts = [
        "",
        "A",
        "Ab\tc é",
        *(generate_text(1, 20)[:size] for size in range(10, 18)),
    ]
    assert np.allclose(
        svm.ngram_features([text.encode() for text in texts]),
        list(map(reference_features, texts)),
    )


def test_predicts_by_family_score_then_votes_and_breaks_ties_by_language_code():
    def predict_candidates(features: np.ndarray) -> set[str]:
        family = model.families[int(np.argmax(features @ model.family_weights))]
        pairs = (
            (pair, weights)
            for pair, weights in model.pair_weights.items()
            if pair[0] in family
        )
        votes = Counter(
            first if features @ weights > 0 else second
            for (first, second), weights in pairs
        )
        return {
            model.languages[index]
            for index in family
            if votes[index] == max(votes.values(), default=0)
        }

    examples = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    features = svm.ngram_features([text.encode() for text, _ in examples])
    model = svm.FamilyClassifier(
        features,
        [lang for _, lang in examples],
        dict.fromkeys(["da", "no", "sv"], "north"),
    )
    eval_texts = [
        generate_text(seed, 1 + seed % 3, " ".join(SYLLABLES.values()))
        for seed in range(100)
    ]
    predicted = (
        model([text.encode() for text in eval_texts]).field("language").to_pylist()
    )
    assert all(
        language in predict_candidates(reference_features(text))
        for text, language in zip(eval_texts, predicted)
    )
    assert len(set(predicted)) == len(SYLLABLES)

    for weights in (model.family_weights, *model.pair_weights.values()):
        weights[:] = 0
    assert model([b"tied"]).field("language").to_pylist() == ["da"]


def test_held_out_labels_do_not_affect_predictions(spark, odd_corpus, tmp_path):
    relabeled = [
        (row[0], row[1], "zz" if plain.in_fold(row[0], 4, 2) else row[2], row[3])
        for row in make_edge_case_documents()
    ]
    assert relabeled != make_edge_case_documents()
    corpora = (odd_corpus, write_corpus(tmp_path, relabeled, [], []))
    assert_same_rows(
        *(queries.language_predictions(spark, corpus) for corpus in corpora)
    )
