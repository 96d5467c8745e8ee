from __future__ import annotations

import random
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ipatlas.llm import language_model, queries, score_documents
from ipatlas.llm.kernels import context_mixing
from ipatlas.llm.kernels.context_mixing import Lane, Mixer
from ipatlas.llm.kernels.units import Splitter
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, generate_text, read_rows
from tests.llm.plain_mixing import ReferenceModel
from tests.support.compare import assert_same_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def test_token_counts_match_reference(spark, corpus):
    report_df = queries.language_model_scores(spark, corpus)
    expected = plain.compute_unigram_scores(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(report_df.drop("score", "bits_per_byte"), expected)
    assert all(
        -np.inf < row.score < 0 < row.bits_per_byte for row in report_df.collect()
    )


def test_scores_do_not_depend_on_partitions_slices_or_blocks(odd_docs, monkeypatch):
    expected_df = score_documents(odd_docs.coalesce(1), lane_pieces=300)
    monkeypatch.setattr(
        language_model, "Splitter", lambda: Splitter(slice_bytes=700, block_tokens=5000)
    )
    assert_same_rows(
        score_documents(odd_docs.repartition(5), lane_pieces=300), expected_df
    )


def test_scores_match_bitwise_reference_with_exact_contexts(spark, monkeypatch):
    docs = [
        (doc_id, (row[1] or "")[:600])
        for doc_id, row in enumerate(make_edge_case_documents())
    ]
    mixer = Mixer()
    monkeypatch.setattr(language_model, "Mixer", lambda: mixer)
    scores_df = score_documents(
        spark.createDataFrame(docs, DOCS_SCHEMA),
        F.col("doc_id") % 4 != 0,
        lane_pieces=50,
    )
    model = ReferenceModel(
        [text for doc_id, text in docs if doc_id % 4], mixer.weights, mixer.corrections
    )
    expected = {
        doc_id: model.text_bits(text, left_out=doc_id % 4 != 0) for doc_id, text in docs
    }
    assert dict(scores_df.select("doc_id", "bits").collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_noise_in_training_set_has_much_higher_bits_per_byte_than_prose(spark):
    # Synthetic data: prose plus two texts of random letters, one of which is held out.
    noise = [
        (
            seed,
            "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz ", k=2000)),
        )
        for seed in (0, 1)
    ]
    docs_df = spark.createDataFrame(
        noise + [(seed, generate_text(seed, 200)) for seed in range(2, 50)], DOCS_SCHEMA
    )
    bpb = dict(
        score_documents(docs_df, F.col("doc_id") > 0)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bpb[1] == pytest.approx(bpb[0], rel=0.1) and bpb[1] > 2 * max(
        bpb[seed] for seed in range(2, 50)
    )


def test_held_out_prose_has_lower_bits_per_byte_than_reordered_prose_and_noise(spark):
    # Synthetic data: prose in which "north" always precedes "wind", the same prose with the two swapped, and noise.
    train_docs = [
        (seed, generate_text(seed, 200).replace("the", "north wind"))
        for seed in range(10, 60)
    ]
    ordered_text = generate_text(1, 200).replace("the", "north wind")
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=1000))
    eval_docs = [
        (1, ordered_text),
        (2, ordered_text.replace("north wind", "wind north")),
        (3, noise),
    ]
    scores_df = score_documents(
        spark.createDataFrame(train_docs + eval_docs, DOCS_SCHEMA),
        F.col("doc_id") >= 10,
    )
    bpb = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bpb[1] < 1.6 and bpb[1] + 0.2 < bpb[2] < 5 < bpb[3]

    single_eval_df = score_documents(
        spark.createDataFrame([*train_docs, eval_docs[0]], DOCS_SCHEMA),
        F.col("doc_id") >= 10,
    )
    assert single_eval_df.filter("doc_id = 1").first().bits_per_byte == pytest.approx(
        bpb[1]
    )


def test_previous_word_disambiguates_words_with_same_first_letter(spark):
    # Synthetic data: "cold" is always followed by "wind" and "far" by "west"; the second eval document swaps them.
    train_docs = [(seed, "cold wind far west " * 20) for seed in range(10, 30)]
    eval_docs = [(1, "cold wind far west"), (2, "cold west far wind")]
    scores_df = score_documents(
        spark.createDataFrame(train_docs + eval_docs, DOCS_SCHEMA),
        F.col("doc_id") >= 10,
    )
    bits = dict(scores_df.select("doc_id", "bits").collect())
    assert bits[1] + 4 < bits[2]


def test_previous_word_disambiguates_words_with_same_prefix_and_suffix(spark):
    # Synthetic data: "cold" is always followed by "storming" and "far" by "streaming"; the second eval document swaps them.
    train_docs = [(seed, "cold storming far streaming " * 20) for seed in range(10, 30)]
    eval_docs = [(1, "cold storming far streaming"), (2, "cold streaming far storming")]
    scores_df = score_documents(
        spark.createDataFrame(train_docs + eval_docs, DOCS_SCHEMA),
        F.col("doc_id") >= 10,
    )
    bits = dict(scores_df.select("doc_id", "bits").collect())
    assert bits[1] + 4 < bits[2]


def test_scores_multi_megabyte_word_without_truncation(spark):
    docs_df = spark.createDataFrame(
        enumerate("ab" * 2_000_000 + suffix for suffix in ("", "", "?")), DOCS_SCHEMA
    )
    _, known_word, unseen_word = (
        score_documents(docs_df, F.col("doc_id") == 0).orderBy("doc_id").collect()
    )
    assert (unseen_word.n_tokens, unseen_word.n_known, unseen_word.n_bytes) == (
        2,
        1,
        4_000_003,
    )
    assert known_word.bits_per_byte < 0.01 and unseen_word.bits > known_word.bits


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    docs_df = spark.createDataFrame(
        [(1, "Ab  c"), (2, None), (3, "\0 \0\0 größe")], DOCS_SCHEMA
    )
    scores_df = score_documents(docs_df, F.lit(False))
    expected = [(1, 3, 6, 8.0), (2, 1, 1, 8.0), (3, 4, 14, 8.0)]
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_bytes", "bits_per_byte"), expected
    )


def test_large_vocabulary_does_not_leak_counts_into_unrelated_contexts(spark):
    # Synthetic data: 400,000 random alphabetic words, and digit-only eval documents whose contexts occur in none of them.
    letters = np.random.default_rng(0).integers(97, 123, (40, 10_000, 8), np.uint8)
    letters[:, :, -1] = 32
    train_docs = [
        (10 + index, words.tobytes().decode()) for index, words in enumerate(letters)
    ]
    digits = "".join(random.Random(0).choices("0123456789", k=500))
    eval_docs = [(1, "00" + digits), (2, "00" + "".join(sorted(digits)))]
    scores_df = score_documents(
        spark.createDataFrame(train_docs + eval_docs, DOCS_SCHEMA),
        F.col("doc_id") >= 10,
    )
    bits = dict(scores_df.select("doc_id", "bits").collect())
    assert bits[1] == pytest.approx(bits[2], rel=1e-6)


def test_mixer_learns_from_bytes_that_occur_once_in_large_corpus(spark, monkeypatch):
    # Synthetic data: 12 MB of one repeated word, and one text with characters that occur nowhere else.
    rare_bytes = bytes(range(34, 64, 2))
    docs_df = spark.createDataFrame(
        [
            (0, rare_bytes.decode()),
            *((seed, "wind " * 100_000) for seed in range(1, 25)),
        ],
        DOCS_SCHEMA,
    )
    mixer = Mixer()
    monkeypatch.setattr(language_model, "Mixer", lambda: mixer)
    score_documents(docs_df)
    corrections_by_partial_byte = mixer.corrections.reshape(256, -1)
    assert all(
        corrections_by_partial_byte[(256 | byte) >> 1].any() for byte in rare_bytes
    )


def build_single_lane(counts: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Return a single lane containing the whole corpus, along with its shared context counts."""
    indices = np.arange(len(counts))
    columns = dict(zip(("piece", "count"), zip(*sorted(counts.items()))))
    pieces = pa.table(
        columns | {"rank": indices, "unit_id": indices, "lane": indices * 0}
    )
    return pieces, context_mixing.count_shared_contexts(pieces)


def count_units_after_the(words: list[bytes]) -> Counter[bytes]:
    tokens = (word + b" " for word in words)
    return Counter(
        unit
        for token in tokens
        for unit in (b"he " + token[:3], token)
        if len(unit) > 3
    )


def train_mixer(counts: dict[bytes, int]) -> Mixer:
    mixer = Mixer()
    trained_params = context_mixing.train_lane(*build_single_lane(counts))
    mixer.values[trained_params["index"].to_numpy()] = trained_params[
        "value"
    ].to_numpy()
    return mixer


def test_word_prefix_probabilities_sum_to_one_and_training_reduces_loss():
    def compute_bits(eval_counts: dict[bytes, int], mixer: Mixer) -> np.ndarray:
        pieces, shared_counts = build_single_lane(
            dict.fromkeys(eval_counts, 0) | train_counts
        )
        scores = context_mixing.score_lane(pieces, shared_counts, mixer)
        bits_by_piece = dict(
            zip(pieces["piece"].to_pylist(), scores["bits"].to_pylist())
        )
        return np.array(
            [bits_by_piece[piece] * count for piece, count in eval_counts.items()]
        )

    train_counts, held_out_counts = (
        count_units_after_the(generate_text(seed, size).encode().split())
        for seed, size in ((1, 5000), (2, 1000))
    )
    prefix_counts = {
        b"he " + bytes([first, second]): 1
        for first in range(256)
        for second in range(256)
    }
    assert np.exp2(
        -compute_bits(prefix_counts, train_mixer(train_counts))
    ).sum() == pytest.approx(1, 1e-9)
    assert (
        compute_bits(held_out_counts, train_mixer(train_counts)).sum()
        < compute_bits(held_out_counts, Mixer()).sum()
    )


def test_each_training_step_uses_weights_from_previous_step():
    text = generate_text(1, 400)
    model = ReferenceModel([text], Mixer().weights, Mixer().corrections)
    unit_counts = Counter(model.units(text))
    event_counts = Counter(
        unit[:end] for unit in unit_counts.elements() for end in range(4, len(unit) + 1)
    )
    sorted_events = sorted(
        event_counts,
        key=lambda event: (lane := Lane(build_single_lane({event: 1})[0])).keys[
            lane.slots[-1, -1]
        ],
    )
    for batch in batched(sorted_events, context_mixing.EVENTS_PER_STEP):
        model.learn({event: event_counts[event] for event in batch})
    mixer = train_mixer(unit_counts)
    assert np.allclose(mixer.weights, model.weights) and np.allclose(
        mixer.corrections, model.corrections
    )
