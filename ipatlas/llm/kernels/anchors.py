"""Select the small subset of corpus suffixes that must be sorted to find every duplicate window.

A window's *anchor* is its minimizer: the short substring with the lowest hash, leftmost on ties. Identical windows
have identical anchors at the same offset. A *segment* is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import (
    block_bounds,
    sliding_uint64,
    mix64,
    find_true_runs,
)

_BLOCK_BYTES = 8 << 20
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


def anchor_bytes(window: int) -> int:
    """Return the anchor length: long enough to be rare, and short enough to be shared by many windows."""
    return 32 if window >= 64 else 8


def pieces(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Extract segments from ``text_key, text`` batches, deduplicating within each block.

    Only the first of a set of identical segments is kept, and all occurrences are emitted as ``settled`` spans.
    Segments whose anchor repeats within the block are flagged as ``known`` sort candidates, and only the first
    segment for each anchor has ``salt`` 0.
    """
    for batch in batches:
        for start, num_rows in block_bounds(batch["text"], _BLOCK_BYTES, len(batch)):
            block = batch.slice(start, num_rows)
            yield from _extract_block_segments(
                block["text_key"], block["text"].to_pylist(), window
            )


def _extract_block_segments(
    keys: pa.Array, texts: list[bytes], window: int
) -> Iterator[pa.RecordBatch]:
    data = b"\0".join(texts)
    offsets = np.r_[0, np.cumsum([len(text) + 1 for text in texts])]
    chunk_starts = range(0, len(data) - window + 1, _CHUNK_WINDOWS)
    segment_columns = zip(
        *(
            _find_chunk_segments(data, chunk_start, offsets, window)
            for chunk_start in chunk_starts
        )
    )
    start, end, position, anchor = map(np.concatenate, segment_columns)

    _, first_index, group, group_sizes = np.unique(
        anchor, return_index=True, return_inverse=True, return_counts=True
    )
    is_candidate = group_sizes[group] > 1
    keep_mask = np.ones(len(anchor), bool)
    duplicate_mask = np.zeros(len(data), bool)
    first_by_content = {}
    for segment in np.flatnonzero(is_candidate):
        original = first_by_content.setdefault(
            data[start[segment] : end[segment]], segment
        )
        if original != segment:
            duplicate_mask[start[segment] : end[segment]] = duplicate_mask[
                start[original] : end[original]
            ] = True
            keep_mask[segment] = False
    salt = np.where(first_index[group] == np.arange(len(anchor)), 0, start + 1)

    def build_batch(
        start, end, anchor_offset, anchor, salt, is_candidate, is_resolved: bool
    ) -> pa.RecordBatch:
        text_index = np.searchsorted(offsets, start, side="right") - 1
        int_columns = {
            "start": start - offsets[text_index],
            "size": end - start,
            "lead": anchor_offset,
            "salt": salt,
        }
        return pa.record_batch(
            {"text_key": keys.take(text_index), "anchor": anchor.view(np.int64)}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
            | {"known": is_candidate, "settled": np.full(len(start), is_resolved)}
        )

    yield build_batch(
        *(
            values[keep_mask]
            for values in (start, end, position - start, anchor, salt, is_candidate)
        ),
        False,
    )
    start, end = find_true_runs(duplicate_mask)
    yield build_batch(
        start,
        end,
        0 * start,
        mix64(start.astype(np.uint64)),
        start + 1,
        start >= 0,
        True,
    )


def _find_chunk_segments(
    data: bytes, chunk_start: int, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor position and anchor hash of each segment in the chunk at ``chunk_start``."""
    chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1]
    hashes = mix64(sliding_uint64(chunk)[:-7])
    width = 8
    while width < anchor_bytes(window):
        hashes = mix64(mix64(hashes[:-width]) + hashes[width:])
        width = 2 * width
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - width + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    boundaries = np.r_[offsets, offsets - window] - chunk_start
    boundaries = boundaries[(boundaries > 0) & (boundaries < len(minimizers))]
    splits = np.unique(
        np.r_[
            0,
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
            boundaries,
            len(minimizers),
        ]
    )
    start = splits[:-1] + chunk_start
    end = splits[1:] + chunk_start + window - 1
    within_text = end < offsets[np.searchsorted(offsets, start, side="right")]
    position = (minimizers[splits[:-1][within_text]] & _POSITION_MASK).astype(np.int64)
    return (
        start[within_text],
        end[within_text],
        position + chunk_start,
        hashes[position],
    )
