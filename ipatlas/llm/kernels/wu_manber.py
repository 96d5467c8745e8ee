"""Wu-Manber multi-pattern matching over words rather than characters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import TokenizedTexts, mix64

WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
HITS_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hit_words", pa.list_(pa.int32())),
        ("item_ids", pa.list_(pa.string())),
    ]
)

_BLOCK_WORDS = 2
_LANE_WORDS = 256


class PatternTable:
    """Shift table and hash buckets for all word windows of one length, specified by their start indices.

    Windows are deduplicated, and each is stored with the ``labels`` of the items that contain it. ``word_ids`` must be
    collision-free.
    """

    def __init__(
        self,
        items: TokenizedTexts,
        starts: np.ndarray,
        length: int,
        word_ids: np.ndarray,
        labels: np.ndarray,
    ):
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = int(np.clip(len(starts).bit_length() + 5, 10, 24))
        window_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            prefix_keys = pa.array(window_ids << 32 | word_ids[starts + offset])
            window_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        window_labels = np.unique(window_ids << 32 | labels[items.text_of(starts)])
        _, unique_indices = np.unique(window_ids, return_index=True)
        self.labels = window_labels.astype(np.int32)
        self.label_bounds = np.searchsorted(
            window_labels >> 32, np.arange(len(unique_indices) + 1)
        )

        starts = starts[unique_indices]
        self.shifts = np.full(1 << self.bits, length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            self.shifts[self._slots(items, starts + end)] = length - 1 - end
        keys = self._keys(items, starts)
        self.windows = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.windows]
        self.data = items.data
        self.bounds = np.stack(
            [items.starts[starts], items.ends[starts + length - 1]], axis=1
        ).astype(np.int32)

    def occurrences(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, start word index and window ID of each match, verified by exact word comparison."""
        starts = self._unskipped(words) - (self.length - 1)
        text_ids = words.text_of(starts)
        keys = self._keys(words, starts)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, side="right")
        is_candidate = (lows < highs) & (
            starts + self.length <= words.first[text_ids + 1]
        )
        for text_id, start, low, high in zip(
            *(
                values[is_candidate].tolist()
                for values in (text_ids, starts, lows, highs)
            )
        ):
            candidate = words.data[
                words.starts[start] : words.ends[start + self.length - 1]
            ].split()
            yield from (
                (text_id, start, window)
                for window in self.windows[low:high].tolist()
                if candidate == self.words_of(window)
            )

    def words_of(self, window: int) -> list[bytes]:
        return self.data[slice(*self.bounds[window].tolist())].split()

    def labels_of(self, window: int) -> np.ndarray:
        return self.labels[self.label_bounds[window] : self.label_bounds[window + 1]]

    def _unskipped(self, words: TokenizedTexts) -> np.ndarray:
        """Return the word positions with a zero shift. The scan is vectorized, with one cursor per lane of words."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _slots(self, words: TokenizedTexts, ends: np.ndarray) -> np.ndarray:
        hashes = words.signatures(ends)
        for offset in range(1, self.block):
            hashes = mix64(mix64(hashes) + words.signatures(ends - offset))
        return hashes >> np.uint64(64 - self.bits)

    def _keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build each window's lookup key from the bucket of its last block and a hash of the preceding words.

        The prefix hash distinguishes templated windows that share the same last block.
        """
        bucket = self._slots(words, starts + self.length - 1)
        prefix_hash = np.zeros(len(starts), np.uint64)
        for offset in range(self.length - self.block):
            prefix_hash = mix64(mix64(prefix_hash) + words.signatures(starts + offset))
        return bucket << np.uint64(32) | prefix_hash >> np.uint64(32)


class WuManberMatcher:
    """Finds word windows from benchmark items in texts.

    Each window length has its own table, so short items do not reduce the shift distance for longer ones.
    """

    def __init__(self, item_ids: list[str], texts: list[bytes], window: int):
        self.item_ids, labels = np.unique(
            np.array(item_ids, object), return_inverse=True
        )
        items = TokenizedTexts(texts, WORD_TRANSLATION_TABLE)
        word_ids = (
            pa.array(items.data.split(), pa.binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts = np.arange(len(items))
        item_indices = items.text_of(starts)
        lengths = np.minimum(items.counts, window)[item_indices]
        in_bounds = starts + lengths <= items.first[item_indices + 1]
        self.tables = [
            PatternTable(items, starts[in_bounds & (lengths == n)], n, word_ids, labels)
            for n in np.unique(lengths).tolist()
        ]

    def __call__(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, WORD_TRANSLATION_TABLE)
        is_hit = np.zeros(len(words), bool)
        matches = defaultdict(set)
        for table in self.tables:
            for text_id, start, window in table.occurrences(words):
                is_hit[start : start + table.length] = True
                matches[text_id].add((table, window))
        hits = np.flatnonzero(is_hit)
        hit_offsets = (hits - words.first[words.text_of(hits)]).astype(np.int32)
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hits, words.first).astype(np.int32), hit_offsets
        )
        item_ids = pa.array(
            [self._holders(matches.get(text_id)) for text_id in range(len(texts))],
            pa.list_(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), hit_words, item_ids], fields=list(HITS_ARROW_TYPE)
        )

    def _holders(self, matches: set[tuple[PatternTable, int]] | None) -> list[str]:
        """Return the sorted IDs of the items that contain any of a text's matched windows."""
        if not matches:
            return []
        return self.item_ids[
            np.unique(
                np.concatenate([table.labels_of(window) for table, window in matches])
            )
        ].tolist()
