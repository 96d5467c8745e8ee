from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ipatlas import MissingInput
from ipatlas.llm import Manifest, TreeShape, build_manifest, fold_proof, queries
from ipatlas.llm.manifest import DOCUMENT_FIELDS
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows, list_working_data
from tests.support.tables import make_df

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def make_docs(sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (7919 * index % 100_003 - 500, source, "en", 6, f"Text {index}")
        for index, source in enumerate(sources)
    ]


def test_report_matches_reference_merkle_tree(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").withColumn(
        "n_chars", F.length("text")
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(1) for name in ("leaf", "tree", "index", "origin")}
    )
    modified_df = docs_df.withColumn(
        "text", F.expr("IF(doc_id % 4 = 1 AND doc_id > 100, lower(text) || '!', text)")
    )
    expected = plain.build_verification_rows(
        *(collect_rows(df.select(*DOCUMENT_FIELDS)) for df in (docs_df, modified_df))
    )
    assert_same_rows(queries.verification_report(docs_df, modified_df), expected)
    assert not expected or {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (TreeShape(), {"hot": 4097, "full": 4096, None: 17, "": 16, "one": 1}),
        (TreeShape(), {"only": 1}),
        (TreeShape(2, 1), {"hot": 19, "b": 4, "c": 1}),
        (
            TreeShape(3, 2),
            {"hot": 82} | {f"source {index}": 1 + index % 11 for index in range(28)},
        ),
        (TreeShape(2, 6), {"hot": 129, "b": 33}),
    ],
    ids=["borders", "one-leaf", "many-tiers", "many-sources", "deep-blocks"],
)
def test_proofs_do_not_depend_on_block_or_tier_layout(
    spark, tmp_path, nothing_fits, shape, sizes
):
    docs = make_docs(sizes)
    manifest_dir = f"{tmp_path}/manifest"
    manifest = build_manifest(
        make_df(spark, DOCS_SCHEMA, docs), manifest_dir, shape=shape
    )
    siblings_hash = F.expr(
        "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256)"
    )
    computed_root = fold_proof(F.col("leaf"), F.col("proof"))
    proofs_df = manifest.proofs().select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root), siblings_hash, computed_root
    )
    assert_same_rows(
        proofs_df,
        [row[:-1] for row in plain.build_verification_rows(docs, docs, shape.arity)],
    )
    for tier_path in tmp_path.glob("manifest/tier-*"):
        assert max(pq.read_table(tier_path)["leaves"].to_pylist()) <= shape.block_leaves


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 4), (2, 7), (3, 5), (16, 4)])
def test_addresses_follow_van_emde_boas_layout(arity, levels):
    def build_layout(depth: int, index: int, levels: int) -> list[tuple[int, int]]:
        if levels == 1:
            return [(depth, index)]
        upper_levels = levels // 2
        lower_roots = range(
            index * arity**upper_levels, (index + 1) * arity**upper_levels
        )
        lower_layouts = (
            build_layout(depth + upper_levels, root, levels - upper_levels)
            for root in lower_roots
        )
        return sum(lower_layouts, build_layout(depth, index, upper_levels))

    addresses = [
        TreeShape(arity).addresses(levels, depth, np.arange(arity**depth))
        for depth in range(levels)
    ]
    layout = build_layout(0, 0, levels)
    assert [addresses[depth][index] for depth, index in layout] == list(
        range(len(layout))
    )


def test_persisted_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    docs = [
        (doc_id, "web", "en", 1, "long " * 700_000 if doc_id == 1 else "")
        for doc_id in range(1, 6)
    ]
    working_data_before = list_working_data(spark)
    manifest_dir = f"{tmp_path}/manifest"
    root = build_manifest(
        make_df(spark, DOCS_SCHEMA, docs).repartition(3), manifest_dir
    ).root
    assert list_working_data(spark) == working_data_before

    changed = (2, "web", "en", 1, None)
    moved = (3, "books", "en", 1, "")
    added = (9, "web", "en", 1, "")
    manifest = Manifest(spark, manifest_dir)
    modified_df = make_df(
        spark, DOCS_SCHEMA, [docs[0], changed, moved, docs[4], docs[4], added]
    )
    verification_df = manifest.verify(modified_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert_same_rows(
        verification_df,
        [(doc_id, doc_id in (1, 5), doc_id == 4) for doc_id in range(1, 6)],
    )
    assert_same_rows(manifest.extras(modified_df).select("doc_id"), [(2,), (3,), (9,)])
    assert manifest.root == root
    assert collect_rows(
        manifest.proofs("doc_id = 4").selectExpr("index", "size(proof)")
    ) == [(3, 1)]


def test_changes_since_returns_row_level_diff(spark):
    def compute_expected_changes(
        new_rows: list[tuple], old_rows: list[tuple]
    ) -> list[tuple]:
        count_deltas = Counter(new_rows)
        count_deltas.subtract(old_rows)
        return [
            (*row[:2], plain.build_verification_rows([row], [row])[0][1], delta)
            for row, delta in count_deltas.items()
            if delta
        ]

    docs = make_docs({"edited": 40, "same": 20, None: 18, "withdrawn": 2})
    duplicate_row = (5, "copies", None, 0, "")
    null_row = (None, None, None, None, None)
    old_rows = [*docs, *[duplicate_row] * 35]
    new_rows = [
        (*docs[0][:4], None),
        *docs[1:-3],
        *[duplicate_row] * 50,
        null_row,
        (1, "added", "en", 1, "x"),
    ]
    old_manifest, new_manifest, empty_manifest = (
        build_manifest(make_df(spark, DOCS_SCHEMA, rows), shape=TreeShape(16, 1))
        for rows in (old_rows, new_rows, [])
    )
    assert_same_rows(
        new_manifest.changes_since(old_manifest),
        compute_expected_changes(new_rows, old_rows),
    )
    assert_same_rows(
        empty_manifest.changes_since(new_manifest),
        compute_expected_changes([], new_rows),
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()

    empty_manifest.fields = ["doc_id"]
    with pytest.raises(ValueError, match="cannot be compared"):
        new_manifest.changes_since(empty_manifest)


def test_opening_incomplete_manifest_raises(spark, tmp_path):
    with pytest.raises(MissingInput):
        Manifest(spark, str(tmp_path))
