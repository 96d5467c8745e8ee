"""Merkle tree blocks stored as digest arrays in van Emde Boas layout (Prokop, 1999).

A block is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a leaf-to-root path touches few contiguous ranges of the array for any page
or cache line size. A node's address can be computed from its level and index alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_DIGEST_DTYPE = np.dtype("V32")
_HEX_DIGEST_LENGTH = 2 * _DIGEST_DTYPE.itemsize
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_BATCH_SIZE = 512


@dataclass(frozen=True)
class TreeShape:
    """Tree dimensions: up to ``arity`` children per node, and blocks (subtrees) up to ``block_height`` edges high."""

    arity: int = 16
    block_height: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "the arity must be at least 2, and a block at least 1 high"
            )

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height

    def height_over(self, width: int) -> int:
        """Return the height of the blocks above a level of ``width`` nodes. Only a root block can be shorter."""
        return next(
            (
                height
                for height in range(self.block_height)
                if self.arity**height >= width
            ),
            self.block_height,
        )

    def addresses(self, n_levels: int, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return the array positions of the nodes at ``depth`` with the given ``indices`` in a tree of ``n_levels``."""
        if n_levels == 1:
            return np.zeros_like(indices)
        top_levels = n_levels // 2
        bottom_levels = n_levels - n_levels // 2
        if depth < top_levels:
            return self.addresses(top_levels, depth, indices)
        subtrees, local_indices = np.divmod(indices, self.arity ** (depth - top_levels))
        return (
            self._size(top_levels)
            + subtrees * self._size(bottom_levels)
            + self.addresses(bottom_levels, depth - top_levels, local_indices)
        )

    def _size(self, n_levels: int) -> int:
        return (self.arity**n_levels - 1) // (self.arity - 1)


@dataclass(frozen=True)
class MerkleBlock:
    """A subtree over ``leaves`` digests, stored from the root to the last leaf. Missing nodes are zero-filled."""

    shape: TreeShape
    height: int
    leaves: int
    nodes: np.ndarray

    @classmethod
    def build(cls, shape: TreeShape, height: int, leaf_digests: bytes) -> MerkleBlock:
        digests = np.frombuffer(leaf_digests, _DIGEST_DTYPE)
        leaf_addresses = shape.addresses(height + 1, height, np.arange(len(digests)))
        block = cls(
            shape, height, len(digests), np.zeros(leaf_addresses[-1] + 1, _DIGEST_DTYPE)
        )
        block.nodes[leaf_addresses] = digests
        for level in range(1, height + 1):
            parents = np.arange(block._width(level))
            parent_digests = b"".join(
                hashlib.sha256(children.encode()).digest()
                for children in block._children(level, parents)
            )
            block.nodes[block._addresses(level, parents)] = np.frombuffer(
                parent_digests, _DIGEST_DTYPE
            )
        return block

    def proofs(self, slots: np.ndarray, upper_steps: pa.Array) -> pa.Array:
        """Build an inclusion proof for each leaf in ``slots``.

        A proof lists the left and right siblings of each node on the path to the block root, then ``upper_steps``.
        """
        steps, step_indices = [], []
        for level in range(self.height):
            nodes, node_indices = np.unique(
                slots // self.shape.arity**level, return_inverse=True
            )
            parents, parent_indices = np.unique(
                nodes // self.shape.arity, return_inverse=True
            )
            children, offsets = (
                self._children(level + 1, parents),
                nodes % self.shape.arity * _HEX_DIGEST_LENGTH,
            )
            step_indices.append(len(steps) + node_indices)
            steps += [
                (children[i][:offset], children[i][offset + _HEX_DIGEST_LENGTH :])
                for i, offset in zip(parent_indices.tolist(), offsets.tolist())
            ]
        step_indices += [
            np.full(len(slots), len(steps) + step) for step in range(len(upper_steps))
        ]
        all_steps = pa.concat_arrays(
            [pa.array(steps, _PROOF_STEP_TYPE), upper_steps.cast(_PROOF_STEP_TYPE)]
        )
        proof_steps = all_steps.take(np.array(step_indices, np.int64).T.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(slots) + 1, dtype=np.int32) * len(step_indices), proof_steps
        )

    def _width(self, level: int) -> int:
        return (self.leaves - 1) // self.shape.arity**level + 1

    def _addresses(self, level: int, indices: np.ndarray) -> np.ndarray:
        return self.shape.addresses(self.height + 1, self.height - level, indices)

    def _children(self, level: int, parents: np.ndarray) -> list[str]:
        """Return each parent's child digests as one hex string.

        ``parents`` must be in ascending order, as only the last one may have fewer than ``arity`` children.
        """
        arity = self.shape.arity
        children = (parents[:, None] * arity + np.arange(arity)).ravel()
        hex_digests = (
            self.nodes[
                self._addresses(level - 1, children[children < self._width(level - 1)])
            ]
            .tobytes()
            .hex()
        )
        return [
            hex_digests[start : start + arity * _HEX_DIGEST_LENGTH]
            for start in range(0, len(hex_digests), arity * _HEX_DIGEST_LENGTH)
        ]


def build_blocks(
    shape: TreeShape, widths: pa.Array, leaf_digests: pa.Array
) -> pa.Array:
    """Build each block's node array from the tree's width at its leaf level and its concatenated leaf digests."""
    heights = map(shape.height_over, widths.to_pylist())
    blocks = (
        MerkleBlock.build(shape, height, digests.as_py())
        for height, digests in zip(heights, leaf_digests)
    )
    return pa.array([block.nodes.tobytes() for block in blocks], pa.binary())


def build_inclusion_proofs(
    batches: Iterable[pa.RecordBatch], shape: TreeShape
) -> Iterator[pa.RecordBatch]:
    """Yield a ``member`` and its full ``proof`` for each of a block's ``members``, whose ``slot`` is the leaf index."""
    for batch in batches:
        for width, n_leaves, nodes, upper_steps, members in zip(*batch.columns):
            height = shape.height_over(width.as_py())
            block = MerkleBlock(
                shape,
                height,
                n_leaves.as_py(),
                np.frombuffer(nodes.as_buffer(), _DIGEST_DTYPE),
            )
            for start in range(0, len(members), _PROOF_BATCH_SIZE):
                member_batch = members.values[start : start + _PROOF_BATCH_SIZE]
                proofs = block.proofs(
                    member_batch.field("slot").to_numpy(), upper_steps.values
                )
                yield pa.record_batch({"member": member_batch, "proof": proofs})
