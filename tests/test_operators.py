"""Test the generic operators against brute-force implementations, using inputs that target edge cases."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from ipaddress import IPv4Address, summarize_address_range

import numpy as np
import pytest
from pyspark.sql import functions as F

from ipatlas.operators.clustering import choose_sites
from ipatlas.operators.components import with_components
from ipatlas.operators.joins import BROADCAST_BYTES_CONF, LookupTable, TableSize
from ipatlas.operators.medians import compute_geometric_medians
from ipatlas.operators.ordering import add_row_numbers, rank_in_slices, top_n_per_group
from ipatlas.operators.proximity import find_nearest_targets, join_within_radius
from ipatlas.operators.ranges import (
    merge_adjacent_ranges,
    ranges_to_networks,
    find_uncovered_ranges,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.geometry import assert_valid_sites, search_min_mean_distance
from tests.support.tables import make_df

POINTS_SCHEMA = "latitude DOUBLE, longitude DOUBLE"
RANGES_SCHEMA = "range_start BIGINT, range_end BIGINT"


def make_point_cloud(
    rng: random.Random, center: tuple[float, float], spread: float, count: int
) -> list[tuple[float, float]]:
    return [
        (
            max(-90.0, min(90.0, rng.gauss(center[0], spread))),
            (rng.gauss(center[1], spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits, how):
    facts_df = spark.range(30_000, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        LookupTable.stored(lookup_df).attach(facts_df, ["key"], how=how),
        facts_df.join(lookup_df, ["key"], how).toArrow(),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, nothing_fits):
    facts_df = spark.range(96_000, numPartitions=64).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = LookupTable.stored(spark.range(100).selectExpr("id AS key")).attach(
        facts_df, ["key"]
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 96_000 / 5


def test_broadcast_decision_uses_measured_size(spark, settings):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    size = TableSize.of(lookup_df)
    assert size.rows == 100 and 100_000 < size.total_bytes < 110_000
    with settings({BROADCAST_BYTES_CONF: "200000"}):
        assert LookupTable.bounded(lookup_df, max_bytes=10**9).is_small
    with settings({BROADCAST_BYTES_CONF: "50000"}):
        assert not LookupTable.bounded(lookup_df, max_bytes=10**9).is_small


def test_ranks_span_slices_and_partitions(spark, nothing_fits):
    df = spark.range(500).selectExpr("id % 3 AS key", "pmod(id * 7919, 1009) AS value")
    numbered_df = add_row_numbers(df, ["value"], "number").checkpoint()
    assert collect_rows(numbered_df.orderBy("number").select("value")) == sorted(
        collect_rows(df.select("value"))
    )
    ranked_df = rank_in_slices(
        df.selectExpr("*", "value DIV 50 AS slice"), ["key"], "slice", "value", "rank"
    )
    expected_df = df.selectExpr(
        "key",
        "value",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY value)) AS rank",
    )
    assert_same_rows(ranked_df.select("key", "value", "rank"), expected_df.toArrow())


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    top_df = top_n_per_group(
        spark.range(6000, numPartitions=2).selectExpr("id", "id % 2 AS key"),
        ["key"],
        "id DESC",
        limit,
    )
    assert_same_rows(
        top_df, [(5999 - n, (5999 - n) % 2, n // 2 + 1) for n in range(2 * limit)]
    )


def test_adjacent_ranges_merge_across_zone_boundaries(spark):
    zone_size = 1 << 16
    ranges = [
        (5, 9, 1),
        (10, zone_size - 1, 1),
        (zone_size, 2 * zone_size - 1, 1),
        (2 * zone_size, 2 * zone_size, 1),
        (2 * zone_size + 1, 2 * zone_size + 1, None),
    ]
    ranges += [
        (2 * zone_size + 2, 2 * zone_size + 3, None),
        (2 * zone_size + 4, 2 * zone_size + 4, 1),
        (2 * zone_size + 6, 3 * zone_size - 1, 1),
    ]
    merged_df = merge_adjacent_ranges(
        make_df(spark, f"{RANGES_SCHEMA}, value BIGINT", ranges), ["value"]
    )
    assert_same_rows(
        merged_df,
        [
            (5, 2 * zone_size, 1),
            (2 * zone_size + 1, 2 * zone_size + 3, None),
            *ranges[-2:],
        ],
    )


@pytest.mark.parametrize(
    ("networks", "gaps"),
    [(["junk"], [(0, 2**32 - 1)]), (["0.0.0.0/1", "128.0.0.0/1"], [])],
)
def test_find_uncovered_ranges_with_no_or_full_coverage(spark, networks, gaps):
    assert_same_rows(
        find_uncovered_ranges(
            make_df(spark, "network STRING", [(network,) for network in networks])
        ),
        gaps,
    )


def test_ranges_to_networks_returns_minimal_cidr_cover(spark):
    rng = random.Random(3)
    ranges = [(0, 2**32 - 1), (1, 2**32 - 2), (2**32 - 1, 2**32 - 1), (0, 0)]
    ranges += [
        tuple(sorted(rng.getrandbits(bits) for _ in range(2)))
        for bits in (4, 12, 32)
        for _ in range(30)
    ]
    expected = [
        (int(network[0]), network.prefixlen)
        for first, last in ranges
        for network in summarize_address_range(IPv4Address(first), IPv4Address(last))
    ]
    assert_same_rows(
        ranges_to_networks(make_df(spark, RANGES_SCHEMA, ranges)), expected
    )


@pytest.mark.parametrize("edges_a_task", [70, 1000])
def test_connected_components_of_path_and_star_graphs(
    spark, nothing_fits, monkeypatch, edges_a_task
):
    monkeypatch.setattr("ipatlas.operators.components._EDGES_A_TASK", edges_a_task)
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(500, n) for n in range(501, 700)]
        + [(800, 800), (-1, 801), (801, -1)]
    )
    nodes_df = make_df(spark, "node BIGINT", [(n,) for n in range(-1, 802)])
    labelled_df = with_components(
        nodes_df, "node", make_df(spark, "src BIGINT, dst BIGINT", edges)
    )
    sizes_df = labelled_df.groupBy("component").agg(
        F.min("node"), F.count("*").alias("nodes")
    )
    components = collect_rows(sizes_df.filter("nodes > 1").drop("component"))
    assert sorted(components) == [(-1, 2), (0, 300), (500, 200)]
    assert labelled_df.count() == 803


def test_find_nearest_targets_in_dense_and_sparse_regions(spark):
    rng = random.Random(4)
    centers = [(48.0, 11.0), (-17.0, 180.0), (90.0, 0.0)]
    targets = [
        point
        for center in centers
        for spread in (0.003, 0.6)
        for point in make_point_cloud(rng, center, spread, 150)
    ]
    targets = sorted({*targets, (10.0, 10.001), (10.0, 9.999)})
    random_points = [
        point
        for center in centers
        for spread in (0.01, 1.0)
        for point in make_point_cloud(rng, center, spread, 25)
    ]
    points = sorted({(10.0, 10.0), (-60.0, 5.0), targets[0], *random_points})

    expected = []
    for point in points:
        distances = [plain.distance_km(point, target) for target in targets]
        if min(distances) <= 50:
            expected.append(
                (
                    *point,
                    min(distances),
                    min(
                        -n
                        for n, km in enumerate(distances)
                        if km <= min(distances) + 1e-6
                    ),
                )
            )
    targets_df = make_df(
        spark,
        f"{POINTS_SCHEMA}, target_id BIGINT",
        [(*target, -n) for n, target in enumerate(targets)],
    )
    assert_same_rows(
        find_nearest_targets(make_df(spark, POINTS_SCHEMA, points), targets_df, 50),
        expected,
    )


def test_join_within_radius_matches_brute_force(spark):
    rng = random.Random(5)
    points = make_point_cloud(rng, (80.0, 180.0), 3, 300)
    centers = make_point_cloud(rng, (80.0, 180.0), 3, 20)
    pairs_df = join_within_radius(
        make_df(spark, POINTS_SCHEMA, points),
        make_df(spark, POINTS_SCHEMA, centers),
        100,
    )
    expected = [
        (*p, *c, km)
        for p, c in itertools.product(points, centers)
        if (km := plain.distance_km(p, c)) <= 100
    ]
    assert_same_rows(pairs_df, expected)


def test_geometric_medians_are_within_tolerance_of_brute_force(spark):
    rng = random.Random(6)
    groups = {
        "single": [(10.0, 20.0)] * 3,
        "two": [(10.0, 20.0)] * 50 + [(12.0, 25.0)] * 51,
        "antipodes": [(10.0, 20.0), (-10.0, -160.0)],
        "date line": make_point_cloud(rng, (-17.0, 180.0), 2, 300)
        + [(50.0, 10.0)] * 20,
        "heavy point": make_point_cloud(rng, (40.0, 5.0), 3, 100) + [(44.0, 9.0)] * 70,
        "two towns": make_point_cloud(rng, (40.0, 5.0), 0.01, 200)
        + make_point_cloud(rng, (45.0, 15.0), 0.01, 199),
        "village": make_point_cloud(rng, (1.0, 1.0), 0.0005, 100),
        "pole": make_point_cloud(rng, (90.0, 0.0), 1, 100),
        "everywhere": make_point_cloud(rng, (0.0, 0.0), 100, 150),
    }
    points_df = make_df(
        spark,
        f"name STRING, {POINTS_SCHEMA}",
        [(name, *point) for name, points in groups.items() for point in points],
    )
    medians = collect_rows(compute_geometric_medians(points_df, "name"))
    assert {name: weight for name, weight, *_ in medians} == {
        name: len(points) for name, points in groups.items()
    }
    for name, _, latitude, longitude, mean_km in medians:
        distances = [
            plain.distance_km((latitude, longitude), point) for point in groups[name]
        ]
        assert mean_km == pytest.approx(np.mean(distances), abs=1e-3)
        min_mean_km = search_min_mean_distance(groups[name])
        assert mean_km <= min_mean_km + max(min_mean_km * 0.001, 0.01), name


@pytest.mark.parametrize(("spread", "count"), [(8.0, 100), (0.05, 20), (1.0, 1)])
def test_choose_sites_converges_and_is_deterministic(spark, spread, count):
    rng = random.Random(7)
    centers = [(-17.0, 180.0), (48.0, 11.0), (85.0, -40.0)]
    weights = Counter(
        {
            p: rng.choice([1, 1, 50])
            for center in centers
            for p in make_point_cloud(rng, center, spread, count)
        }
    )
    points_df = make_df(
        spark,
        f"{POINTS_SCHEMA}, weight BIGINT",
        [(*point, weight) for point, weight in weights.items()],
    )
    sites = collect_rows(choose_sites(points_df, 8, seed=1))
    assert_valid_sites(sites, weights, min(8, len(weights)))
    repartitioned_sites = collect_rows(
        choose_sites(points_df.repartition(3), 8, seed=1)
    )
    assert [site[:4] for site in repartitioned_sites] == [site[:4] for site in sites]
