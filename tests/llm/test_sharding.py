from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ipatlas.llm import assign_shards, queries, write_shards
from ipatlas.llm.sharding import schedule_groups
from tests.llm import plain
from tests.llm.corpora import assert_preserves_other_columns, read_rows
from tests.support.compare import assert_same_rows


def test_shard_loads_match_reference_schedule(spark, corpus):
    docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    report_df = queries.shard_assignment(spark, corpus)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in docs
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)

    loads = [0] * 8
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in report_df.collect():
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.size, row.text_crc32].add(row.shard)
    text_counts = Counter(text for _, text in docs)
    assert loads == plain.compute_shard_loads(
        [(len(text) + 1) * count for text, count in text_counts.items()], 8
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 60), max_size=12),
    st.integers(1, 9),
)
def test_batch_scheduling_matches_sequential_scheduling(histogram, num_shards):
    loads = [0] * num_shards
    for size, counts_by_shard in schedule_groups(
        sorted(histogram.items(), reverse=True), num_shards
    ):
        for shard, num_groups in counts_by_shard.items():
            loads[shard] += size * num_groups
    assert loads == plain.compute_shard_loads(
        list(Counter(histogram).elements()), num_shards
    )


def test_scheduling_scales_to_a_billion_equal_sized_groups():
    assert dict(schedule_groups([(10, 1), (1, 10**9)], 2))[1] == {
        0: 499_999_995,
        1: 500_000_005,
    }


def test_sharding_by_custom_group_column_is_deterministic(odd_docs, settings):
    sharded_df = assign_shards(odd_docs, 3, group=F.col("source"))
    assert (
        sharded_df.select("source", "shard").distinct().count()
        == odd_docs.select("source").distinct().count()
    )
    assert_preserves_other_columns(sharded_df, odd_docs, ["size", "shard", "slot"])
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            sharded_df, assign_shards(odd_docs.repartition(4), 3, group=F.col("source"))
        )


def test_heavily_duplicated_row_is_split_for_slot_assignment(spark, odd_docs):
    null_docs_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id AS part", "id AS count", "id AS _repeat"
    )
    docs_df = odd_docs.select("doc_id", "text").unionByName(
        null_docs_df, allowMissingColumns=True
    )
    baseline_df = assign_shards(docs_df, 3)
    split_df = assign_shards(docs_df, 3, repeat_limit=50)
    assert_same_rows(split_df.drop("size", "shard", "slot"), docs_df)
    assignment_columns = ("doc_id", "text", "size", "shard", "slot")
    assert_same_rows(
        split_df.select(*assignment_columns), baseline_df.select(*assignment_columns)
    )
    (staging_dir,) = {
        path.rpartition("/")[0]
        for path in split_df.inputFiles()
        if "repeated-rows" in path
    }
    assert (
        max(
            row["count"]
            for row in spark.read.parquet(staging_dir).groupBy("part").count().collect()
        )
        == 100
    )


def test_written_shards_are_sorted_by_slot(spark, odd_docs, tmp_path):
    write_shards(
        assign_shards(odd_docs.select("doc_id", "text"), 2), str(tmp_path / "shards")
    )
    slots_per_shard = [
        [
            row.slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for row in spark.read.parquet(str(path)).collect()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, slots_per_shard)) == odd_docs.count() and all(
        slots == list(range(len(slots))) for slots in slots_per_shard
    )
