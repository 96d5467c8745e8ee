"""Brute-force, pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

WHITESPACE = " \t\n\x0b\f\r"


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def find_benchmark_hits(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return ``(doc_id, n_words, hit_words, item_ids)`` for each document."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window, 0) + 1 if item_tokens else 0):
            item_ids_by_ngram[item_tokens[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    rows = []
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_tokens) - length + 1):
                if doc_tokens[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[
                        doc_tokens[start : start + length]
                    ]
        rows.append(
            (doc_id, len(doc_tokens), sorted(hit_positions), sorted(matched_item_ids))
        )
    return rows


def compute_mix_targets(
    sizes: dict[str | None, int], weights=(5, 2, 1), budget_ratio=1.5, max_copies=2
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[index % len(weights)]
        for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while uncapped_weights:
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = float(max_copies * sizes[source])
            remaining_budget -= targets[source]
            del uncapped_weights[source]
    return targets


def compute_shard_loads(group_sizes: list[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(group_sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def compute_rule_counts(text: str | None) -> tuple[int, ...]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_rules(text: str | None, stop_words: tuple[str, ...]) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = compute_rule_counts(
        text
    )
    n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
    n_uppercase_runs = sum(
        is_upper and len(list(run)) > 1
        for is_upper, run in groupby(text or "", str.isupper)
    )
    return (
        n_words >= max(50, 2 * n_repeat_words, 10 * n_symbols, 2 * n_lines)
        and 3 * n_words <= word_chars <= 12 * n_words
        and 100 * sum(word.lower() in stop_words for word in split_words(text))
        >= 6 * n_words
        and 10 * n_uppercase_runs <= 3 * n_words
        and 2 * n_dup_lines <= n_lines
    )


def compute_unigram_scores(docs: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)`` for each document."""
    tokenized_docs = [[*split_words(lower(text)), None] for _, text in docs]
    held_out = [in_fold(doc_id, 10, 0) for doc_id, _ in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    rows = []
    for (doc_id, _), tokens, is_held_out in zip(docs, tokenized_docs, held_out):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / denominator) for token in tokens
        )
        rows.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    return rows


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
        or "0",
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_components(fingerprints: set[int], max_distance: int = 3) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def compute_simhash_rows(docs: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id)`` for each document."""
    fingerprints = [simhash(text) for _, text in docs]
    component_of = hamming_components(set(fingerprints))
    doc_ids_by_component = defaultdict(list)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        doc_ids_by_component[component_of[fingerprint]] += (
            [] if doc_id is None else [doc_id]
        )
    return [
        (
            doc[0],
            f"{bits:016x}",
            min(doc_ids_by_component[component_of[bits]], default=None),
        )
        for doc, bits in zip(docs, fingerprints)
    ]


def remove_shared_lines(
    docs: list[tuple], min_length: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Return ``(doc_id, n_lines, n_dropped, kept_text)`` for each document."""
    doc_ids_by_line, rows = defaultdict(set), []
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(
                -math.inf if doc_id is None else doc_id
            )
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in docs:
        lines, doc_key = (text or "").split("\n"), (
            -math.inf if doc_id is None else doc_id
        )
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(lower(line.strip(WHITESPACE)), doc_key) == doc_key
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def remove_repeated_substrings(docs: list[tuple], window: int = 200) -> list[tuple]:
    """Return ``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return rows


def hash_merkle_leaf(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: the left and right sibling hashes at every level."""
    level, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            first_sibling = node_index - node_index % arity
            proof.append(
                (
                    "".join(level[first_sibling:node_index]),
                    "".join(level[node_index + 1 : first_sibling + arity]),
                )
            )
        level, leaves_per_node = [
            sha256("".join(level[start : start + arity]))
            for start in range(0, len(level), arity)
        ], leaves_per_node * arity
    return level[0], proofs


def build_verification_rows(
    docs: list[tuple], candidates: list[tuple], arity: int = 16
) -> list[tuple]:
    """Build the report that verifies each candidate against its row in ``docs``. Rows start with an ID and a source."""
    by_source = defaultdict(list)
    for doc, candidate in zip(docs, candidates):
        by_source[doc[1]].append(
            (
                doc[0] is not None,
                doc[0] or 0,
                hash_merkle_leaf(doc),
                doc[0],
                hash_merkle_leaf(candidate),
            )
        )
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([entry[2] for entry in sorted(by_source[source])], arity)
        for source in sources
    ]
    root, source_proofs = build_merkle_tree(
        [subroot for subroot, _ in trees] or [""], arity
    )
    report = []
    for source, (subroot, proofs), source_proof in zip(sources, trees, source_proofs):
        for (_, _, leaf, doc_id, node), proof in zip(sorted(by_source[source]), proofs):
            for left_siblings, right_siblings in proof + source_proof:
                node = sha256(left_siblings + node + right_siblings)
            report.append(
                (
                    doc_id,
                    leaf,
                    subroot,
                    root,
                    sha256("".join(sum(proof + source_proof, ()))),
                    node,
                    node == root,
                )
            )
    return report
