"""Executor-side code for connected components. This module is serialized with the task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_EDGES_IN_MEMORY = 2_000_000


def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its local component, given ``src, dst, src_rank, dst_rank`` edges."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    src, dst, src_rank, dst_rank = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([src, dst]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([src_rank, dst_rank])[first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch(
        [nodes, nodes[parent], ranks[parent]], names=["node", "leader", "rank"]
    )
