"""SimHash fingerprinting and near-duplicate linking within grid cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from ipatlas.llm.kernels.blocks import rebatch_by_key

EVEN_BITS_MASK = 0x5555555555555555

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed int64. A bit is set if more than half of the shingle hashes set it."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Manhattan distance between the popcounts of two-bit segments, a lower bound on Hamming distance.

    Each popcount is unary-encoded as "any set" and "both set", so a difference equals the number of differing bits.
    """
    one = np.uint64(1)
    even_mask = np.uint64(EVEN_BITS_MASK)
    any_set = ((left | left >> one) ^ (right | right >> one)) & even_mask
    both_set = ((left & left >> one) ^ (right & right >> one)) & even_mask
    return np.bitwise_count(any_set | both_set << one)


def link_within_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``src, dst`` edges that link each fingerprint to the root of its near-duplicate component within a cell.

    The input has columns ``cell, fingerprint`` and must be sorted by cell.
    """
    for batch in rebatch_by_key(batches, "cell"):
        cell_ids = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(cell_ids))
        rows, offset = roots[:-1].copy(), 1
        while len(rows := rows[cell_ids[rows] == cell_ids[rows + offset]]):
            candidates = rows[
                manhattan_distance(fingerprints[rows], fingerprints[rows + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
            offset += 1
            rows = rows[rows + offset < len(cell_ids)]
        non_roots = np.flatnonzero(roots != np.arange(len(cell_ids)))
        yield pa.record_batch(
            {
                "src": fingerprints[non_roots].view(np.int64),
                "dst": fingerprints[roots[non_roots]].view(np.int64),
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
