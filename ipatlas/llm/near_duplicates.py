"""Near-duplicate detection with SimHash, using a grid join on the bit counts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments and mapped to the point given by their bit counts. The Manhattan
distance between two points never exceeds the Hamming distance between their fingerprints. Near-duplicates therefore
differ in at most ``max_distance`` coordinates, and share a cell in at least one of the grids, each of which omits that
many coordinate groups.
"""

from __future__ import annotations

import random
from functools import partial, reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, apply_text_kernel, row_key
from ipatlas.llm.kernels import simhash
from ipatlas.operators.components import with_components
from ipatlas.operators.joins import LookupTable
from ipatlas.storage import materialize_as_parquet

_SEGMENTS = 32
_GROUPS_PER_GRID = 2


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2048,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Shingles are ``shingle_words`` words long, with A-Z lowercased, and are hashed with XXH64 (seed 42); a shorter text
    is a single shingle. Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest ID in the connected component. No match is missed: cells with more than ``cell_limit`` distinct
    fingerprints are split using finer grids, so the limit bounds task memory without affecting the result.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are all returned, and rows
    with the same ID are matched only by their text. Null IDs sort last, so ``component_id`` is null only if every ID
    in the component is null. Other columns are ignored, and empty input returns no rows. A text larger than 2 MiB is
    hashed in full, in its own block.
    """
    fingerprints_df, canonical_df = _compute_components(
        docs, shingle_words, max_distance, cell_limit
    )
    labeled_df = fingerprints_df.join(canonical_df, "fingerprint", "left")
    return labeled_df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2048,
) -> DataFrame:
    """Keep one document, with all its columns, from each connected component of ``simhash_components``.

    The document with the smallest ID is kept. Ties are broken by text digest, then arbitrarily among exact duplicates.
    Documents are anti-joined with the keys to drop, so no text is shuffled as long as those keys can be broadcast.
    """
    fingerprints_df, canonical_df = _compute_components(
        docs, shingle_words, max_distance, cell_limit
    )
    key_counts_df = (
        fingerprints_df.groupBy("row_key", "fingerprint")
        .count()
        .join(canonical_df, "fingerprint")
    )
    flagged_df = key_counts_df.selectExpr(
        "row_key", "count", "row_key = leader.row_key AS leads"
    )
    duplicate_keys = LookupTable.stored(
        flagged_df.filter("NOT leads OR count > 1").drop("count"),
        repeated="count_if(leads)",
    )

    temp_cols = TempColumns(docs)
    keyed_df = temp_cols.add(docs, row_key=row_key())
    join_key = temp_cols.name("row_key")

    def join_duplicate_keys(condition: str, how: str) -> DataFrame:
        key_lookup = duplicate_keys.with_rows(
            duplicate_keys.rows.filter(condition).select(
                F.col("row_key").alias(join_key)
            )
        )
        return key_lookup.attach(keyed_df, [join_key], how=how)

    deduplicated_df = join_duplicate_keys("true", "left_anti")
    if duplicate_keys.stats["repeated"]:
        deduplicated_df = deduplicated_df.union(
            join_duplicate_keys("leads", "left_semi").dropDuplicates([join_key])
        )
    return temp_cols.finish(deduplicated_df)


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Build ``src``-``dst`` edges between distinct fingerprints, giving the same components as all matching pairs."""
    if not 0 <= max_distance < 16 or cell_limit < 2:
        raise ValueError(
            "max_distance must be between 0 and 15, and cell_limit at least 2"
        )
    fingerprint = F.col("fingerprint")
    members_df = fingerprints_df.select(
        _explode_grid_cells(
            F.lit(0),
            _unary_segment_counts(fingerprint),
            _build_grid_masks(max_distance),
        ),
        "fingerprint",
    )
    within_limit_dfs = []
    for level in count():
        oversized_cells_df = materialize_as_parquet(
            members_df.groupBy("cell").count().filter(F.col("count") > cell_limit),
            "crowded-cells",
        )
        if oversized_cells_df.isEmpty():
            break
        within_limit_dfs.append(
            members_df.join(oversized_cells_df, "cell", "left_anti")
        )
        refined_cell = _explode_grid_cells(
            F.col("cell"), fingerprint, _build_refinement_masks(max_distance, level)
        )
        members_df = materialize_as_parquet(
            members_df.join(oversized_cells_df, "cell", "left_semi").select(
                refined_cell, "fingerprint"
            ),
            "finer-cells",
        )
    cells_df = (
        reduce(DataFrame.unionByName, within_limit_dfs, members_df)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells_df.mapInArrow(
        partial(simhash.link_within_cells, max_distance=max_distance),
        "src BIGINT, dst BIGINT",
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints, and the canonical document (``leader``) of each fingerprint's component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_kernel(
        partial(simhash.compute_fingerprints, shingle_words=shingle_words), "BIGINT"
    )
    hashed_df = docs.select(
        "doc_id", row_key().alias("row_key"), fingerprint.alias("fingerprint")
    )
    fingerprints_df = materialize_as_parquet(hashed_df, "simhash")
    first_doc = F.min(
        F.struct(
            F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key", "fingerprint"
        )
    )
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(first_doc.alias("first")),
        "distinct-simhash",
    )
    nodes_df = with_components(
        distinct_df,
        "fingerprint",
        build_fingerprint_edges(distinct_df, max_distance, cell_limit),
    )
    canonical_df = materialize_as_parquet(
        nodes_df.groupBy("component").agg(F.min("first").alias("leader")),
        "component-leaders",
    )
    return fingerprints_df, materialize_as_parquet(
        nodes_df.join(canonical_df, "component").select("fingerprint", "leader"),
        "simhash-leaders",
    )


def _unary_segment_counts(bits: Column) -> Column:
    """Replace each two-bit segment with its bit count, encoded in unary."""
    low = bits.bitwiseAND(simhash.EVEN_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(simhash.EVEN_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _explode_grid_cells(
    parent_cell: Column, coordinates: Column, masks: list[int]
) -> Column:
    """Explode into one row per grid, with a cell ID hashed from the parent cell, grid index and masked coordinates."""
    signed_masks = (F.lit(mask - (mask >> 63 << 64)).cast("bigint") for mask in masks)
    cells = (
        F.xxhash64(parent_cell, F.lit(grid_index), coordinates.bitwiseAND(mask))
        for grid_index, mask in enumerate(signed_masks)
    )
    return F.explode(F.array(*cells)).alias("cell")


def _build_grid_masks(max_distance: int) -> list[int]:
    """Build masks over the packed counts such that any ``max_distance`` segments are all excluded by at least one mask."""
    num_groups = max_distance + _GROUPS_PER_GRID
    group_masks = [
        sum(3 << 2 * segment for segment in range(group, _SEGMENTS, num_groups))
        for group in range(num_groups)
    ]
    return [
        sum(combination) for combination in combinations(group_masks, _GROUPS_PER_GRID)
    ]


def _build_refinement_masks(max_distance: int, level: int) -> list[int]:
    """Build disjoint bit masks, different for each level, such that matching fingerprints agree under at least one."""
    shuffled_bits = random.Random(level).sample(range(64), 64)
    return [
        sum(1 << bit for bit in shuffled_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]
