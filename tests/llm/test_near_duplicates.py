from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ipatlas.llm import drop_near_duplicates, queries
from ipatlas.llm.kernels.simhash import manhattan_distance
from ipatlas.llm.near_duplicates import build_fingerprint_edges
from tests.llm import plain
from tests.llm.corpora import assert_preserves_other_columns, read_rows
from tests.support.compare import assert_same_rows

UINT64_VALUES = st.integers(0, 2**64 - 1)


def test_components_match_all_pairs_reference(spark, corpus):
    expected = plain.compute_simhash_rows(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_components(spark, corpus), expected)


@given(UINT64_VALUES, UINT64_VALUES)
def test_embedding_distance_is_lower_bound_on_hamming_distance(left, right):
    popcounts = [
        [(bits >> 2 * segment & 3).bit_count() for segment in range(32)]
        for bits in (left, right)
    ]
    (distance,) = manhattan_distance(
        np.array([left], np.uint64), np.array([right], np.uint64)
    )
    assert (
        distance
        == sum(abs(a - b) for a, b in zip(*popcounts))
        <= (left ^ right).bit_count()
    )


@pytest.mark.parametrize(("max_distance", "cell_limit"), [(3, 2048), (3, 40), (1, 40)])
def test_edges_preserve_connectivity_in_oversized_cells(
    spark, max_distance, cell_limit
):
    rng, fingerprints = random.Random(1), []
    for _ in range(3):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(200):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.append(rng.choice(fingerprints[-40:]) ^ flip_mask)
    # These fingerprints all have the same embedding: exactly one bit is set in each segment.
    fingerprints += [
        0x5555555555555555 ^ sum(3 << 2 * s for s in rng.sample(range(10), 3))
        for _ in range(200)
    ]
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed_fingerprints], "fingerprint BIGINT"
    )
    edges = build_fingerprint_edges(fingerprints_df, max_distance, cell_limit).collect()
    assert plain.components(signed_fingerprints, edges) == plain.hamming_components(
        signed_fingerprints, max_distance
    )


def test_keeps_one_row_per_component(odd_corpus, odd_docs, nothing_fits):
    rows = plain.compute_simhash_rows(
        read_rows(odd_corpus, "documents", "doc_id", "text")
    )
    component_by_fingerprint = plain.hamming_components(
        {int(fingerprint, 16) for _, fingerprint, _ in rows}
    )
    canonical_ids = {
        component_by_fingerprint[int(fingerprint, 16)]: canonical_id
        for _, fingerprint, canonical_id in rows
    }
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(canonical_id,) for canonical_id in canonical_ids.values()],
    )
    assert_preserves_other_columns(deduplicated_df, odd_docs, [])
