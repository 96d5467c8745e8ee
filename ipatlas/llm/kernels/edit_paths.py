"""Minimum-cost edits that make a conversation's role sequence valid, found as a shortest path in a layered graph.

Each layer represents a row, and its nodes are the states of the role grammar. A path's weight is one big integer: the
cost in the high digits, followed by one digit per letter of the audit string, left-aligned and zero-padded. The minimum
weight therefore identifies the cheapest path, with ties broken by the lexicographic order of the audit string.

Consecutive layers can be collapsed into one summary layer whose edges are their shortest paths. The audit strings of
those paths all end on the same row, so none is a prefix of another and each can be replaced by its single-digit rank.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from ipatlas.llm.kernels.packing import iter_rows

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)

# Each row is encoded as the first letter of its role (uppercase if its text is truncated) or as one of these codes.
OTHER_ROLE, MUST_GO, THE_END = "x", "-", "$"

EDGES_TYPE = "ARRAY<STRUCT<source: INT, target: INT, cost: BIGINT, rank: INT>>"
BOUNDARIES_TYPE = "ARRAY<STRUCT<source: INT, target: INT>>"
EDITS_TYPE = (
    "STRUCT<cost: BIGINT, audit: STRING, turns: ARRAY<STRUCT<row: INT, role: STRING>>>"
)

_BOUNDARY_FIELDS = {"source": pa.int32(), "target": pa.int32()}
_EDGES_ARROW_TYPE = pa.list_(
    pa.struct(_BOUNDARY_FIELDS | {"cost": pa.int64(), "rank": pa.int32()})
)
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_EDITS_ARROW_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": _TURNS_ARROW_TYPE}
)

# Maps each state to the expected role and the next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
_DIGIT_BITS = 3
_TO_DIGITS = str.maketrans("DIKR", "1234")
_TO_LETTERS = str.maketrans("1234", "DIKR")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus a penalty for truncated rows that are not deleted. Keeping a row is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated row at least 0"
            )


class Edge(NamedTuple):
    """A state transition between adjacent layers, with the octal digits it appends to the audit string."""

    source: int
    target: int
    cost: int
    digits: str


Layer = Sequence[Edge]


def build_row_layer(row_code: str, costs: EditCosts) -> Layer:
    """Build the edges for one row, each with or without a preceding insert. A second insert is never optimal."""

    def make_edge(source: int, target: int, cost: int, ops: str) -> Edge:
        return Edge(
            source,
            target,
            cost + ops.count("I") * costs.insert,
            ops.translate(_TO_DIGITS),
        )

    if row_code == THE_END:
        return [
            make_edge(state, CLOSED, 0, "I" * n_inserts)
            for state, n_inserts in _CLOSING_INSERTS.items()
        ]
    edges = []
    penalty = costs.truncated * row_code.isupper()
    for source in _EXPECTED_TRANSITIONS:
        for prefix, state in (("", source), ("I", _EXPECTED_TRANSITIONS[source][1])):
            edges.append(make_edge(source, state, costs.delete, prefix + "D"))
            if row_code == MUST_GO:
                continue
            role, target = _EXPECTED_TRANSITIONS[state]
            if row_code.lower() == role[0]:
                edges.append(make_edge(source, target, penalty, prefix + "K"))
            else:
                edges.append(
                    make_edge(source, target, penalty + costs.rerole, prefix + "R")
                )
            if state == START and row_code.lower() == "s":
                edges.append(make_edge(source, AFTER_SYSTEM, penalty, "K"))
    return edges


class LayeredGraph:
    """A sequence of layers. ``width`` is the number of bits reserved for the longest possible audit string."""

    def __init__(self, layers: Sequence[Layer]):
        self.layers = layers
        self.width = 2 * _DIGIT_BITS * len(layers)
        self.audit_mask = (1 << self.width) - 1

    def least_weights(self, target: int) -> dict[int, int]:
        """Return the minimum path weight from each initial state that can reach the final state ``target``."""
        width, suffix_weights = self.width, {target: 0}
        for layer in reversed(self.layers):
            min_weights: dict[int, int] = {}
            for edge in layer:
                if (suffix := suffix_weights.get(edge.target)) is not None:
                    audit = (
                        int(edge.digits or "0", 8) << width | suffix & self.audit_mask
                    )
                    weight = (
                        (suffix >> width) + edge.cost
                    ) << width | audit >> _DIGIT_BITS * len(edge.digits)
                    min_weights[edge.source] = min(
                        weight, min_weights.get(edge.source, weight)
                    )
            suffix_weights = min_weights
        return suffix_weights

    def lightest_path(self, source: int, target: int) -> list[Edge]:
        """Return the shortest path, one edge per layer, by decoding the audit digits of the minimum weight."""
        digits = f"{self.least_weights(target)[source] & self.audit_mask:0{self.width // _DIGIT_BITS}o}"
        path, state, offset = [], source, 0
        for layer in self.layers:
            (edge,) = (
                edge
                for edge in layer
                if edge.source == state and digits.startswith(edge.digits, offset)
            )
            path.append(edge)
            state, offset = edge.target, offset + len(edge.digits)
        return path

    def as_one_layer(self) -> list[tuple[int, int, int, int]]:
        """Return ``(source, target, cost, rank)`` for every shortest path, ranked by audit string within each source."""
        paths = sorted(
            (source, weight & self.audit_mask, target, weight >> self.width)
            for target in range(CLOSED + 1)
            for source, weight in self.least_weights(target).items()
        )
        return [
            (source, target, cost, rank)
            for _, group in groupby(paths, itemgetter(0))
            for rank, (source, _, target, cost) in enumerate(group, 1)
        ]


class EditPathSolver:
    """Finds minimum-cost edits for role sequences encoded as one character per row."""

    def __init__(self, costs: EditCosts):
        codes = f"sua{OTHER_ROLE}"
        self._layers = {
            code: build_row_layer(code, costs)
            for code in codes + codes.upper() + MUST_GO + THE_END
        }

    def edits(
        self, sequences: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        """Return the optimal edits between two states as ``EDITS_TYPE``.

        Most conversations share a role sequence, so the inputs are deduplicated before solving.
        """
        problems = list(
            zip(sequences.to_pylist(), sources.to_pylist(), targets.to_pylist())
        )
        indices = {
            problem: index for index, problem in enumerate(dict.fromkeys(problems))
        }
        solutions = pa.array(
            [self._solve(*problem) for problem in indices], _EDITS_ARROW_TYPE
        )
        return solutions.take(
            pa.array([indices[problem] for problem in problems], pa.int32())
        )

    def summaries(self, sequences: pa.Array) -> pa.Array:
        """Collapse each role sequence into one summary layer of ``EDGES_TYPE``."""
        return pa.array(
            [
                self._graph(sequence).as_one_layer()
                for sequence in sequences.to_pylist()
            ],
            _EDGES_ARROW_TYPE,
        )

    def _graph(self, sequence: str) -> LayeredGraph:
        return LayeredGraph([self._layers[code] for code in sequence])

    def _solve(
        self, sequence: str, source: int, target: int
    ) -> tuple[int, str, list[tuple]]:
        """Return the cost, audit string and repaired turns.

        Each turn holds its source row (``None`` if inserted) and its new role (``None`` if unchanged).
        """
        path = self._graph(sequence).lightest_path(source, target)
        turns = []
        for row, edge in enumerate(path):
            state = edge.source
            for op in edge.digits.translate(_TO_LETTERS).rstrip("D"):
                role, state = _EXPECTED_TRANSITIONS[state]
                turns.append((None if op == "I" else row, None if op == "K" else role))
        return (
            sum(edge.cost for edge in path),
            "".join(edge.digits for edge in path).translate(_TO_LETTERS),
            turns,
        )


def _build_summary_graph(run: list[list[dict]]) -> LayeredGraph:
    return LayeredGraph(
        [
            [Edge(e["source"], e["target"], e["cost"], str(e["rank"])) for e in summary]
            for summary in run
        ]
    )


def merge_summaries(runs: pa.Array) -> pa.Array:
    """Merge each run of consecutive summaries into one summary layer of ``EDGES_TYPE``."""
    return pa.array(
        [_build_summary_graph(run.as_py()).as_one_layer() for run in runs],
        _EDGES_ARROW_TYPE,
    )


def split_path(runs: pa.Array, sources: pa.Array, targets: pa.Array) -> pa.Array:
    """Return each summary's entry and exit states on the shortest path through its run, as ``BOUNDARIES_TYPE``."""
    endpoints = zip(sources.to_pylist(), targets.to_pylist())
    paths = (
        _build_summary_graph(run.as_py()).lightest_path(*states)
        for run, states in zip(runs, endpoints)
    )
    return pa.array(
        [[edge[:2] for edge in path] for path in paths],
        pa.list_(pa.struct(_BOUNDARY_FIELDS)),
    )


def aggregate_chunks(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted chunks per conversation: sum counts, concatenate audits and SHA-256 the joined ``lines``."""
    key_col, *count_cols, audit_col, digest_col = schema.names
    for conversation_id, chunks in groupby(iter_rows(batches), itemgetter(key_col)):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for chunk in chunks:
            counts.update({name: chunk[name] for name in count_cols})
            audits.append(chunk[audit_col])
            for line in chunk["lines"]:
                digest.update((separator + line).encode())
                separator = "\n"
        record = {
            key_col: conversation_id,
            **counts,
            audit_col: "".join(audits),
            digest_col: digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([record], schema)
