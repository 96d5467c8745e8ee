"""Merkle tree manifest for a dataset: a root digest that commits to every row, and a short inclusion proof per row.

Each source has a Merkle tree over its rows, and a top-level tree is built over the source roots. A parent node is the
SHA-256 of its children's digests, encoded as lowercase hex. Trees are stored in *tiers* of blocks, where each block is
an aligned subtree in van Emde Boas order and the block roots of one tier are the leaves of the next. A task holds one
block in memory at a time, regardless of the size or number of sources.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ipatlas.llm.kernels.van_emde_boas import (
    TreeShape,
    build_blocks,
    build_inclusion_proofs,
)
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.ordering import add_row_numbers
from ipatlas.session import create_empty_df
from ipatlas.storage import (
    new_folder_path,
    read_text,
    materialize_as_parquet,
    temporary_storage,
    write_text,
    write_and_reload,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = -1
_MANIFEST_FILE = "manifest.json"
_PROOF_TYPE = "ARRAY<STRUCT<before: STRING, after: STRING>>"
_PATHS_SCHEMA = f"place STRUCT<tier: INT, tree: BIGINT, index: BIGINT>, subroot STRING, proof {_PROOF_TYPE}"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and the sibling digests in its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write a manifest of the documents' ``fields`` to a new folder (under the shared folder by default) and open it.

    Within a source, leaves are sorted by ``doc_id`` (nulls first), then by digest, and each duplicate row gets its own
    leaf. Sources are sorted by their UTF-8 bytes, with the null source first. On each level with more than one node,
    every group of ``shape.arity`` consecutive nodes gets a parent, as does a final partial group; a single leaf is its
    own root. Null and empty fields hash differently. Columns not in ``fields`` are ignored, regardless of their names.
    Empty input produces no entries and no root.

    Texts of any length are hashed map-side, so only digests are shuffled.
    """
    spark = docs.sparkSession
    folder, tier_dfs = folder or new_folder_path(spark, "manifest"), []

    def build_tiers(nodes_df: DataFrame, max_width: int) -> None:
        """Recursively write tiers from ``tree, width, index, node`` rows until every tree is reduced to its root."""
        tier_dfs.append(
            write_and_reload(_blocks(nodes_df, shape), f"{folder}/tier-{len(tier_dfs)}")
        )
        if max_width > shape.block_leaves:
            width_sql = f"(width - 1) DIV {shape.block_leaves} + 1 AS width"
            roots_df = (
                tier_dfs[-1]
                .filter("NOT is_top")
                .selectExpr("tree", width_sql, "block AS index", "root AS node")
            )
            build_tiers(roots_df, (max_width - 1) // shape.block_leaves + 1)

    with temporary_storage(spark):
        indexed_df, num_sources, max_width = _assign_leaf_positions(
            docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
        )
        entries_df = write_and_reload(indexed_df, f"{folder}/entries")
    build_tiers(entries_df.withColumnRenamed("leaf", "node"), max_width)
    top_tree_tier = len(tier_dfs)
    source_roots_df = reduce(DataFrame.union, tier_dfs).filter("is_top")
    build_tiers(
        source_roots_df.selectExpr(
            f"{_TOP_TREE_ID}L AS tree",
            f"{num_sources}L AS width",
            "tree AS index",
            "root AS node",
        ),
        num_sources,
    )

    (root,) = tier_dfs[-1].select("root").first() or (None,)
    metadata = {
        "root": root,
        "fields": fields,
        "shape": asdict(shape),
        "tiers": len(tier_dfs),
        "crown_tier": top_tree_tier,
    }
    write_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(metadata))
    return Manifest(spark, folder)


class Manifest:
    """A completed manifest written by :func:`build_manifest`. Publish its ``root`` to pin the dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        metadata = json.loads(read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        self.root: str | None = metadata["root"]
        self.fields: list[str] = metadata["fields"]
        self.shape = TreeShape(**metadata["shape"])
        self._tiers = metadata["tiers"]
        self._crown_tier = metadata["crown_tier"]

    def entries(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf`` and ``index`` within its source's ``tree``."""
        return self.spark.read.parquet(f"{self.folder}/entries").drop("width")

    def proofs(self, where: Column | str = "true") -> DataFrame:
        """Return the entries matching a condition, with their source's ``subroot`` and their inclusion ``proof``.

        A proof has one step per level up to the root, holding the sibling digests ``before`` and ``after`` the node.
        Proofs are larger than most documents, so consume them in the same stage and avoid shuffling them.
        """
        return self._with_proofs(self.entries().filter(where))

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a dataset copy against the root, returning all :meth:`proofs` with ``folded_root`` and ``verified``.

        Each entry's root is recomputed from the identical row in the copy, falling back to the row with the same
        ``doc_id`` and the smallest digest. If neither exists, ``folded_root`` is null. Use :meth:`extras` to find rows
        that exist only in the copy.
        """
        copy_leaves_df = materialize_as_parquet(
            copy_df.select(F.struct("doc_id").alias("id"), self._leaf()), "copy-leaves"
        )
        distinct_leaves_df = materialize_as_parquet(
            copy_leaves_df.selectExpr("leaf", "leaf AS equal_leaf").distinct(),
            "distinct-leaves",
        )
        leaves_by_id_df = materialize_as_parquet(
            copy_leaves_df.groupBy("id").agg(F.min("leaf").alias("id_leaf")),
            "leaves-by-id",
        )
        entries_df = self.entries()
        matched_df = (
            entries_df.withColumn("id", F.struct("doc_id"))
            .join(distinct_leaves_df, "leaf", "left")
            .join(leaves_by_id_df, "id", "left")
        )
        proofs_df = self._with_proofs(
            matched_df.selectExpr(
                *entries_df.columns, "coalesce(equal_leaf, id_leaf) AS found_leaf"
            )
        )
        recomputed_df = proofs_df.withColumn(
            "folded_root", fold_proof(F.col("found_leaf"), F.col("proof"))
        ).drop("found_leaf")
        return recomputed_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(self.root)
        )

    def extras(self, copy_df: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of a copy's modified or added rows, which match no entry."""
        return copy_df.select("doc_id", self._leaf()).subtract(
            self.entries().select("doc_id", "leaf")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff two versions of a dataset using only their manifests.

        Returns each ``doc_id``, ``source`` and ``leaf`` whose row count changed, with the delta in ``copies`` (negative
        for deletions). An updated row appears as one deleted leaf and one inserted leaf. Only entries in blocks with
        different roots are compared; inserting or deleting a row also shifts all later blocks of its source.

        Raises ``ValueError`` unless both manifests commit to the same fields, including ``doc_id``.
        """
        if self.fields != previous.fields or "doc_id" not in self.fields:
            raise ValueError(
                f"manifests of {previous.fields} and of {self.fields} cannot be compared by document"
            )
        manifests_by_sign = {1: self, -1: previous}
        join_keys = ["sign", "tree", "block"]
        block_dfs = (
            manifest._lowest_roots().withColumn("sign", F.lit(sign))
            for sign, manifest in manifests_by_sign.items()
        )
        is_unmatched_sql = (
            "count(*) OVER (PARTITION BY source, first_index, root) = 1 AS is_alone"
        )
        unmatched_df = (
            reduce(DataFrame.union, block_dfs)
            .selectExpr(*join_keys, is_unmatched_sql)
            .filter("is_alone")
        )
        changed_blocks = LookupTable.stored(unmatched_df.select(*join_keys))
        entry_dfs = (
            manifest.entries().selectExpr(
                "*",
                f"{sign} AS sign",
                f"index DIV {manifest.shape.block_leaves} AS block",
            )
            for sign, manifest in manifests_by_sign.items()
        )
        candidates_df = changed_blocks.attach(
            reduce(DataFrame.union, entry_dfs),
            join_keys,
            how="left_semi",
            may_be_skewed=False,
        )
        return (
            candidates_df.groupBy("doc_id", "source", "leaf")
            .agg(F.sum("sign").alias("copies"))
            .filter("copies != 0")
        )

    def _lowest_roots(self) -> DataFrame:
        """Return the ``root`` of each tier-0 block, with its ``source`` and the index of its first entry."""
        source_lookup = LookupTable.stored(
            self.entries().filter("index = 0").select("tree", "source")
        )
        blocks_df = self.spark.read.parquet(f"{self.folder}/tier-0")
        roots_df = blocks_df.selectExpr(
            "tree", "block", f"block * {self.shape.block_leaves} AS first_index", "root"
        )
        return source_lookup.attach(roots_df, ["tree"])

    def _leaf(self) -> Column:
        return leaf_digest(self.fields).alias("leaf")

    def _with_proofs(self, entries_df: DataFrame) -> DataFrame:
        """Add proofs by propagating each block root's proof down from the top tier. Only tier 0 has a row per entry."""
        block_size = self.shape.block_leaves
        paths_df = create_empty_df(self.spark, _PATHS_SCHEMA)
        for tier in range(self._tiers - 1, 0, -1):
            member_sql = f"struct(slot, {_leaf_position_sql(tier, 'tree', f'block * {block_size} + slot')} AS place, subroot)"
            members = F.expr(
                f"transform(sequence(0, leaves - 1), slot -> {member_sql})"
            )
            proofs_df = self._prove(self._tier(tier, paths_df), members)
            paths_df = paths_df.unionByName(
                materialize_as_parquet(proofs_df, "block-proofs")
            )

        positioned_df = entries_df.selectExpr(
            "*",
            f"index DIV {block_size} AS block",
            f"int(index % {block_size}) AS slot",
        )
        requests_df = positioned_df.groupBy("tree", "block").agg(
            F.collect_list(F.struct("slot", *entries_df.columns)).alias("asked")
        )
        members = F.transform(
            F.sort_array("asked"),
            lambda member: member.withField("subroot", F.col("subroot")),
        )
        return self._prove(
            self._tier(0, paths_df).join(requests_df.hint("merge"), ["tree", "block"]),
            members,
        )

    def _tier(self, tier: int, paths_df: DataFrame) -> DataFrame:
        """Read a tier's blocks, each with its source's ``subroot`` and the ``proof`` for the block's own root."""
        top_tree_position = _leaf_position_sql(
            self._crown_tier, f"{_TOP_TREE_ID}L", "tree"
        )
        next_tier_position = _leaf_position_sql(tier + 1, "tree", "block")
        blocks_df = self.spark.read.parquet(f"{self.folder}/tier-{tier}")
        joined_df = blocks_df.selectExpr(
            "*", f"IF(is_top, {top_tree_position}, {next_tier_position}) AS place"
        ).join(paths_df, "place", "left")
        return joined_df.withColumn(
            "subroot", F.expr(f"IF(is_top AND tree != {_TOP_TREE_ID}, root, subroot)")
        )

    def _prove(self, blocks_df: DataFrame, members: Column) -> DataFrame:
        root_proof = F.coalesce("proof", F.array().cast(_PROOF_TYPE)).alias("above")
        requests_df = blocks_df.select(
            "width", "leaves", "nodes", root_proof, members.alias("members")
        )
        member_type = requests_df.schema["members"].dataType.elementType
        schema = (
            StructType()
            .add("member", member_type)
            .add("proof", DataType.fromDDL(_PROOF_TYPE))
        )
        proofs_df = requests_df.mapInArrow(
            partial(build_inclusion_proofs, shape=self.shape), schema
        )
        return proofs_df.select("member.*", "proof").drop("slot")


def _leaf_position_sql(tier: int, tree: str, index: str) -> str:
    """Return the SQL for a struct that identifies a leaf by tier, tree and index."""
    return f"named_struct('tier', {tier}, 'tree', {tree}, 'index', {index})"


def _assign_leaf_positions(leaves_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with ``tree``, ``width`` and ``index`` added, the number of trees, and the maximum width."""
    # Salt with the input partition ID to spread heavily duplicated rows, which are interchangeable, across tasks.
    salted_df = materialize_as_parquet(
        leaves_df.withColumn("origin", F.spark_partition_id()), "leaves"
    )
    numbered_df = add_row_numbers(
        salted_df, ["source", "doc_id", "leaf", "origin"], "row"
    ).withColumn("key", F.struct("source"))
    source_ranges_df = numbered_df.groupBy("key").agg(
        F.min("row").alias("first_row"), F.count("*").alias("width")
    )
    tree_lookup = LookupTable.stored(
        add_row_numbers(source_ranges_df, ["key"], "tree"),
        trees="count(*)",
        widest="coalesce(max(width), 0)",
    )
    indexed_df = tree_lookup.attach(numbered_df, ["key"]).selectExpr(
        *leaves_df.columns, "tree", "width", "row - first_row AS index"
    )
    return indexed_df, tree_lookup.stats["trees"], tree_lookup.stats["widest"]


def _blocks(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    def build_block_nodes(widths: pa.Array, leaves: pa.Array) -> pa.Array:
        return build_blocks(shape, widths, leaves)

    block_leaves_df = nodes_df.groupBy(
        "tree", "width", F.expr(f"index DIV {shape.block_leaves} AS block")
    ).agg(
        F.expr("int(count(*)) AS leaves"),
        F.expr(
            "unhex(array_join(sort_array(collect_list(struct(index, node))).node, '')) AS digests"
        ),
    )
    blocks_df = block_leaves_df.withColumn(
        "nodes", F.arrow_udf(build_block_nodes, "BINARY")("width", "digests")
    )
    is_top_sql = f"width <= {shape.block_leaves} AS is_top"
    return blocks_df.selectExpr(
        "* EXCEPT (digests)", "lower(hex(substring(nodes, 1, 32))) AS root", is_top_sql
    )
