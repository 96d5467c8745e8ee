"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import FOLD_CASE, STRETCH_BYTES, TokenizedTexts, mix64

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b"aeiouAEIOU",
    b" ",
    b"\n",
    b".",
    b",",
    b"!?",
    b"#*$%&<>",
    b"|",
    string.punctuation.encode(),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_TEXT_INDEX_BITS = np.uint64(12)


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute one feature row per text (at most 4096 texts): sizes, byte and word ratios, and repetition metrics.

    Each text is split into the fewest equal chunks of at most ``STRETCH_BYTES``, and their features are averaged.
    """
    chunk_counts = [1 + max(len(text) - 1, 0) // STRETCH_BYTES for text in texts]
    stats = _compute_statistics(
        [text[: len(text) // n_chunks] for text, n_chunks in zip(texts, chunk_counts)]
    )
    for row, (text, n_chunks) in enumerate(zip(texts, chunk_counts)):
        for i in range(1, n_chunks):
            stats[row] += _compute_statistics(
                [text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]]
            )[0]
    return stats / np.array(chunk_counts, np.float32)[:, None]


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = histograms.sum(axis=1)
    byte_freqs = histograms / np.maximum(n_bytes, 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    words = TokenizedTexts(texts, FOLD_CASE)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    lengths = words.ends - words.starts
    hashes = words.signatures(np.arange(len(words)))
    n_words = np.maximum(words.counts, 1)
    is_repeat = np.r_[
        False, (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ][: len(words)]
    word_stats = [
        np.bincount(text_ids, value, len(texts))
        for value in (lengths, lengths <= 3, lengths >= 15, is_repeat)
    ]
    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[same_text]
    word_stats += [
        *_repetition_counts(hashes, text_ids, len(texts)),
        *_repetition_counts(trigrams, text_ids[2:][same_text], len(texts)),
    ]

    line_stats = np.array([_line_statistics(text) for text in texts]).T
    size_stats = [
        n_bytes,
        words.counts,
        entropy,
        n_words / np.maximum(line_stats[0], 1),
    ]
    columns = [
        *size_stats,
        *(histograms @ _BYTE_CLASS_MATRIX).T / np.maximum(n_bytes, 1),
        *(np.array(word_stats) / n_words),
        *line_stats,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def packed_statistics(texts: list[bytes]) -> pa.Array:
    return pa.array([row.tobytes() for row in document_statistics(texts)], pa.binary())


def _repetition_counts(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate hashes and the count of the most frequent hash."""
    shift = np.uint64(64) - _TEXT_INDEX_BITS
    keys, counts = np.unique(
        text_ids.astype(np.uint64) << shift | hashes >> _TEXT_INDEX_BITS,
        return_counts=True,
    )
    text_ids = (keys >> shift).astype(np.int64)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, counts - 1, texts), max_counts


def _line_statistics(text: bytes) -> tuple[float, float, float]:
    """Return the non-blank line count and the fractions that are duplicates and that end in terminal punctuation."""
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    n_terminated = sum(line.endswith((b".", b"?", b'"')) for line in lines)
    return (
        len(lines),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        n_terminated / max(len(lines), 1),
    )
