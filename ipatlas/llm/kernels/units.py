"""Bag-of-units encoding of texts, so that byte sequences repeated in a corpus are counted and scored only once.

A text is tokenized into its words, each with a trailing space, followed by ``END_OF_TEXT``. A *unit* consists of
``CONTEXT_BYTES`` bytes of context and the bytes encoded after them. Each token yields two units. Its *head* is its
first ``CONTEXT_BYTES`` bytes prefixed by the preceding bytes of the text, so a head always has a space as its third
byte and at least one byte after it. The second unit is the token itself, which encodes the remaining bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ipatlas.llm.kernels.blocks import STRETCH_BYTES, block_bounds, sliding_uint64
from ipatlas.llm.kernels.packing import flatten_binary, compress_array, decompress_array

END_OF_TEXT = b"\n"
CONTEXT_BYTES = 3
SMOOTHING = 0.1

_DOC_FIELDS = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "trained_on": pa.bool_(),
    "n_bytes": pa.int64(),
}
_UNIT_FIELDS = {"number": pa.int32(), "unit": pa.binary(), "count": pa.int64()}
BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        **_UNIT_FIELDS,
        "docs": pa.list_(pa.struct(_DOC_FIELDS)),
        "bags": pa.binary(),
    }
)

_WHITESPACE_PATTERN = rb"[\x20\x09-\x0D]"
_UNITS_PER_BATCH = 1 << 16


@dataclass
class _Slice:
    """Dictionary-encoded documents, or one chunk of a long document.

    ``units`` holds the distinct units, and ``numbers`` the compressed dictionary indices of the tokens and heads.
    """

    docs: pa.StructArray
    n_tokens: np.ndarray
    units: pa.Array
    numbers: bytes


@dataclass(frozen=True)
class Splitter:
    """Tokenizes ``slice_bytes`` of text at a time and groups the slices into blocks that share a unit dictionary.

    A block is flushed once it reaches ``block_tokens`` or ``block_units``.
    """

    slice_bytes: int = STRETCH_BYTES
    block_tokens: int = 6 << 20
    block_units: int = 3 << 20

    def split_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert ``row, doc_id, trained_on, text`` batches to one row per block unit and one row of bags per slice.

        Like row IDs, block IDs increase sequentially from the task's first ``row``.
        """
        yield from self._blocks(batches)
        # The Python worker is reused, so Arrow's pool would otherwise retain the memory of the largest block.
        pa.default_memory_pool().release_unused()

    def _blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, block_id = [], None
        for text_slice in self._slices(batches):
            block_id = (
                text_slice.docs[0]["row"].as_py() if block_id is None else block_id
            )
            pending.append(text_slice)
            n_tokens = sum(s.n_tokens.sum() for s in pending)
            n_units = sum(len(s.units) for s in pending)
            if n_tokens >= self.block_tokens or n_units >= self.block_units:
                yield from _iter_block_batches(block_id, pending)
                pending, block_id = [], block_id + 1
        if pending:
            yield from _iter_block_batches(block_id, pending)

    def _slices(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Slice]:
        for batch in batches:
            for start, n_rows in block_bounds(
                batch["text"], self.slice_bytes, len(batch)
            ):
                docs = batch.slice(start, n_rows)
                prev_token = END_OF_TEXT
                chunks = (
                    self._cut(docs["text"][0].as_buffer())
                    if n_rows == 1
                    else [(docs["text"], True)]
                )
                for texts, is_last in chunks:
                    text_slice, prev_token = _tokenize_slice(
                        docs, texts, is_last, prev_token
                    )
                    yield text_slice

    def _cut(self, text: pa.Buffer) -> Iterator[tuple[pa.Array, bool]]:
        """Split a text at whitespace boundaries, yielding ``(chunk, is_last)`` pairs."""
        start = 0
        whitespace = re.compile(_WHITESPACE_PATTERN)
        while match := whitespace.search(text, start + self.slice_bytes):
            yield pa.array([text[start : match.end()].to_pybytes()], pa.string()), False
            start = match.end()
        yield pa.array([text[start:].to_pybytes()], pa.string()), True


def _tokenize_slice(
    docs: pa.RecordBatch, texts: pa.Array, is_last: bool, prev_token: bytes
) -> tuple[_Slice, bytes]:
    """Tokenize ``texts`` and return the resulting slice and its last token."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    words = pc.binary_join_element_wise(encoded.dictionary.cast(pa.binary()), b"", b" ")
    vocab = pa.concat_arrays([words, pa.array([END_OF_TEXT, prev_token])])
    doc_ends = np.r_[
        0, np.cumsum(is_word.to_numpy(zero_copy_only=False), dtype=np.int32)
    ][parts.offsets.to_numpy()[1:]]
    token_ids = np.insert(
        encoded.indices.to_numpy(), doc_ends if is_last else [], len(words)
    )
    n_tokens = np.diff(doc_ends, prepend=0) + is_last
    ids_with_prev = np.r_[np.int32(len(words) + 1), token_ids]
    heads, head_ids = _extract_heads(vocab, ids_with_prev)

    byte_offsets = np.r_[0, np.cumsum(pc.binary_length(vocab).to_numpy()[token_ids])][
        np.r_[0, np.cumsum(n_tokens)]
    ]
    metadata = (
        docs.drop_columns("text")
        .append_column("n_bytes", pa.array(np.diff(byte_offsets)))
        .to_struct_array()
    )
    units = pa.concat_arrays([vocab[:-1], heads])
    compressed_ids = compress_array(
        np.r_[token_ids, head_ids + len(words) + 1], np.int32
    )
    return (
        _Slice(metadata.cast(pa.struct(_DOC_FIELDS)), n_tokens, units, compressed_ids),
        vocab[ids_with_prev[-1]].as_py(),
    )


def _extract_heads(
    vocab: pa.Array, token_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the heads of all tokens except the first, returning the distinct heads and the indices.

    For deduplication, each head is packed into a little-endian integer with its length in the most significant byte.
    """
    data, offsets = flatten_binary(vocab)
    lengths = np.diff(offsets)
    prefix_lengths = np.minimum(lengths, CONTEXT_BYTES).astype(np.uint64)
    prefixes = (
        sliding_uint64(data)[offsets[:-1]] & (1 << 8 * prefix_lengths) - 1
    ) << 8 * CONTEXT_BYTES | prefix_lengths + CONTEXT_BYTES << 56
    # Pad short suffixes with spaces: a text's initial context is all spaces, and a space precedes every word.
    suffixes = sliding_uint64(bytes(CONTEXT_BYTES) + data)[offsets[1:]] & 0xFFFFFF
    suffixes = np.where(
        lengths == 1,
        0x202020,
        np.where(lengths == 2, suffixes & 0xFFFF00 | 0x20, suffixes),
    )
    encoded = pa.array(
        suffixes[token_ids[:-1]] | prefixes[token_ids[1:]]
    ).dictionary_encode()
    head_bytes = encoded.dictionary.to_numpy().view(np.uint8).reshape(-1, 8)
    head_offsets = np.r_[0, np.cumsum(head_bytes[:, -1])].astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(head_offsets),
        pa.py_buffer(head_bytes[np.arange(8) < head_bytes[:, -1:]]),
    ]
    return (
        pa.Array.from_buffers(pa.binary(), len(head_bytes), buffers),
        encoded.indices.to_numpy(),
    )


def _iter_block_batches(
    block_id: int, slices: list[_Slice]
) -> Iterator[pa.RecordBatch]:
    def make_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in BLOCK_SCHEMA
        }
        return pa.record_batch(
            null_columns | {"block": np.full(n_rows, block_id)} | columns, BLOCK_SCHEMA
        )

    pa.default_memory_pool().release_unused()
    encoded = (
        pa.chunked_array([text_slice.units for text_slice in slices])
        .dictionary_encode()
        .chunks
    )
    pa.default_memory_pool().release_unused()
    units = encoded[-1].dictionary
    counts = np.zeros(len(units), np.int64)
    for text_slice, id_mapping in zip(slices, encoded, strict=True):
        unit_ids = id_mapping.indices.to_numpy()[
            decompress_array(text_slice.numbers, np.int32).reshape(2, -1)
        ]
        is_training = np.repeat(
            text_slice.docs.field("trained_on").to_numpy(zero_copy_only=False),
            text_slice.n_tokens,
        )
        counts += np.bincount(unit_ids[:, is_training].ravel(), minlength=len(units))
        # Sort by document and unit so that the deltas are small and compress well.
        bags = np.sort(
            unit_ids
            + np.repeat(
                np.arange(len(text_slice.docs)) * len(units), text_slice.n_tokens
            ),
            axis=None,
        )
        docs = pa.ListArray.from_arrays([0, len(text_slice.docs)], text_slice.docs)
        yield make_batch(
            docs=docs,
            bags=pa.array([compress_array(np.diff(bags, prepend=0), np.uint32)]),
        )
    for start in range(0, len(units), _UNITS_PER_BATCH):
        stop = min(start + _UNITS_PER_BATCH, len(units))
        yield make_batch(
            number=np.arange(start, stop, dtype=np.int32),
            unit=units[start:stop],
            count=counts[start:stop],
        )


def score_block(slices: pa.Table, unit_costs: pa.Table, denominator: float) -> pa.Table:
    """Score each document in a block by summing over its bag of units.

    ``unit_costs`` holds each unit's ``bits``, ``own_bits`` and ``token_count``, the last of which is null for heads.
    """
    unit_costs = unit_costs.take(np.argsort(unit_costs["number"].to_numpy()))
    is_token = unit_costs["token_count"].is_valid().to_numpy()
    counts = unit_costs["token_count"].fill_null(0).to_numpy()
    log_probs = np.where(is_token, np.log10((counts + SMOOTHING) / denominator), 0)
    costs = np.stack([unit_costs["bits"].to_numpy(), unit_costs["own_bits"].to_numpy()])
    scored_tables = []
    for doc_list, bags in zip(slices["docs"], slices["bags"]):
        docs = pa.Table.from_struct_array(doc_list.values)
        doc_indices, unit_ids = np.divmod(
            np.cumsum(decompress_array(bags.as_py(), np.uint32), dtype=np.int64),
            len(counts),
        )
        is_training = docs["trained_on"].to_numpy().astype(np.int8)[doc_indices]
        values = (
            is_token[unit_ids],
            counts[unit_ids] > 0,
            log_probs[unit_ids],
            costs[is_training, unit_ids],
        )
        n_tokens, n_known, unigram_log10, bits = (
            np.bincount(doc_indices, value, len(docs)) for value in values
        )
        sums = {
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
        }
        sums |= {
            "unigram_log10": unigram_log10.astype(float),
            "bits": bits.astype(float),
        }
        scored_tables.append(
            pa.table(dict(zip(docs.column_names, docs.columns)) | sums)
        )
    return pa.concat_tables(scored_tables)
