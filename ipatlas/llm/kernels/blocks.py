"""Split Arrow batches into size-bounded blocks, and view a block as flat arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
WHITESPACE_TO_SPACE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256))
FOLD_CASE = WHITESPACE_TO_SPACE.lower()
# Number of bytes of a single text that a kernel expands into arrays at a time.
STRETCH_BYTES = 2 << 20


def block_bounds(
    texts: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield the start row and row count of each block. A text longer than ``max_bytes`` gets its own block."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), max_rows)
        yield start, num_rows
        start += num_rows


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split. Buffers one batch and one group."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values. The high bits are the best mixed."""
    return (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian integer, zero-padded past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


class TokenizedTexts:
    """Texts split into words, using a translation table that maps every separator to a space."""

    def __init__(self, texts: list[bytes], translation: bytes):
        self.data = b" ".join([*texts, b""]).translate(translation)
        self.offsets = np.r_[
            0, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        ]
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data, np.uint8) != 32
        )
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self._eight_bytes = sliding_uint64(self.data)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def signatures(self, word_indices: np.ndarray) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        starts = self.starts[word_indices]
        ends = self.ends[word_indices]
        num_bytes = np.minimum(ends - starts, 8)
        unused_bits = (64 - 8 * num_bytes).astype(np.uint64)
        prefix = self._eight_bytes[starts] << unused_bits
        suffix = self._eight_bytes[ends - num_bytes] << unused_bits
        return mix64(mix64(prefix + (ends - starts).astype(np.uint64)) + suffix)
