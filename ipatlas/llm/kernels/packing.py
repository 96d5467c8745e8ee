"""Helpers for storing arrays as compressed binary values in Spark rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def compress_array(values: np.ndarray, dtype: type) -> bytes:
    """Compress a numeric array with zstd after a byte shuffle, which groups bytes of equal significance."""
    byte_planes = (
        values.astype(dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd"), np.uint8
    )
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )


def flatten_binary(values: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values and their ``len(values) + 1`` zero-based offsets."""
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]
