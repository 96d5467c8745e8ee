"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), used to find duplicate windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import find_true_runs, rebatch_by_key

_SHALLOW_CHARACTERS = 7


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. The row width must be a multiple of eight."""
    characters = strings.view(">u8")[:, :_SHALLOW_CHARACTERS].astype(np.uint64)
    order, tied_ranges = multikey_quicksort(characters)
    for low, high in tied_ranges:
        tied_rows = order[low:high]
        order[low:high] = tied_rows[
            blind_trie_argsort(
                [int.from_bytes(strings[row].data) for row in tied_rows.tolist()]
            )
        ]
    return order


def multikey_quicksort(
    characters: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the indices that sort the rows, and the ranges in that order whose rows tie on all characters.

    Each step partitions every unsorted range three ways around a pivot. The equal partition advances to the next
    character.
    """
    order = np.arange(len(characters))
    tied_ranges = []
    low = np.array([0])
    size = np.array([len(characters)])
    depth = np.array([0])
    while len(low):
        range_ids = np.repeat(np.arange(len(low)), size)
        positions = np.arange(len(range_ids)) + np.repeat(
            low - (np.cumsum(size) - size), size
        )
        keys = characters[order[positions], depth[range_ids]]
        pivots = characters[order[low + size // 2], depth][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        size = np.bincount(partition_ids, minlength=3 * len(low)).reshape(-1, 3)
        low = low[:, None] + np.cumsum(size, axis=1) - size
        depth = depth[:, None] + [0, 1, 0]
        is_tied = (size > 1) & (depth == characters.shape[1])
        tied_ranges += zip(low[is_tied].tolist(), (low + size)[is_tied].tolist())
        is_unsorted = (size > 1) & ~is_tied
        low = low[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
    return order, tied_ranges


def blind_trie_argsort(strings: list[int]) -> list[int]:
    """Return the indices that sort equal-length strings encoded as integers.

    An internal node ``[zero, one, bit]`` stores only the bit at which its strings branch, and a leaf is a string index.
    Insertion descends on those bits alone and then does one full comparison, so a long common prefix is read once.
    """
    stack, indices_by_leaf = [0], {0: [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], stack[0]
        while isinstance(node, list):
            node = node[string >> node[2] & 1]
        bit = (string ^ strings[node]).bit_length() - 1
        if bit < 0:
            indices_by_leaf[node].append(index)
            continue
        parent, branch = stack, 0
        while isinstance(node := parent[branch], list) and node[2] > bit:
            parent, branch = node, string >> node[2] & 1
        parent[branch] = [node, index, bit] if string >> bit & 1 else [index, node, bit]
        indices_by_leaf[index] = [index]
    order = []
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += node[1], node[0]
        else:
            order += indices_by_leaf[node]
    return order


def find_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by windows shared by two segments with the same ``route``. Input must be sorted by it.

    Sorts both the suffixes that start at the anchors and the reversed prefixes that end there. Windows that start at
    the same offset (``lead``) before their anchors are equal if they fall in the same LCP interval in both orders.
    """
    for segments in rebatch_by_key(batches, "route"):
        contents, anchor_offsets, routes = (
            segments["bytes"].to_pylist(),
            segments["lead"].to_numpy(),
            segments["route"].to_numpy(),
        )
        suffixes = _SuffixArray(
            routes,
            [
                segment[offset:]
                for segment, offset in zip(contents, anchor_offsets.tolist())
            ],
        )
        prefixes = _SuffixArray(
            routes,
            [
                segment[:offset][::-1]
                for segment, offset in zip(contents, anchor_offsets.tolist())
            ],
        )
        min_anchor_offsets = anchor_offsets - (
            np.array([len(segment) for segment in contents]) - window
        )

        is_duplicate = np.zeros((len(contents), window + 1), bool)
        for offset in range(min_anchor_offsets.min(), anchor_offsets.max() + 1):
            rows = np.flatnonzero(
                (min_anchor_offsets <= offset) & (offset <= anchor_offsets)
            )
            window_keys = suffixes.intervals(window - offset, rows) * (
                len(contents) + 1
            ) + prefixes.intervals(offset, rows)
            _, group, group_sizes = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            rows = rows[group_sizes[group] > 1]
            is_duplicate[rows, anchor_offsets[rows] - offset] = True

        run_starts, run_ends = find_true_runs(is_duplicate.ravel())
        rows, span_offsets = np.divmod(run_starts, window + 1)
        start = segments["start"].to_numpy()[rows] + span_offsets
        spans = {
            "start": start.astype(np.int32),
            "size": (run_ends - run_starts + window - 1).astype(np.int32),
        }
        yield pa.record_batch(
            {"text_key": segments["text_key"].take(rows).combine_chunks()} | spans
        )


class _SuffixArray:
    """A suffix array grouped by route, with the longest common prefix (LCP) of each string and its predecessor."""

    def __init__(self, routes: np.ndarray, strings: list[bytes]):
        width = max(map(len, strings)) // 8 * 8 + 8
        padded = np.frombuffer(
            b"".join(string.ljust(width, b"\0") for string in strings), np.uint8
        )
        matrix = np.hstack(
            [routes.reshape(-1, 1).view(np.uint8), padded.reshape(-1, width)]
        )
        order = argsort_strings(matrix)
        mismatches = matrix[order[1:]] != matrix[order[:-1]]
        mismatches[:, -1] = True
        self.common = np.r_[-1, mismatches.argmax(axis=1) - routes.itemsize]
        self.ranks = np.argsort(order)

    def intervals(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's LCP interval id, shared by strings with the same route and first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.ranks[rows]]
