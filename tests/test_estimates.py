"""Tests for approximation, sampling and prediction jobs against exact results and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ipatlas import plans
from ipatlas.plans.definitions import build_sql_query
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.geometry import assert_valid_sites, search_min_mean_distance
from tests.support.tables import (
    utc_timestamp,
    read_report,
    read_table,
    run_sql,
    write_tables,
)

FOUND_WITH_COUNTRY_SQL = "found WHERE country_name IS NOT NULL"


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, build_sql_query(query)))


def copy_with_modified_table(data_dir: str, folder, table: str, transform) -> str:
    tables = {
        name: read_table(data_dir, name)
        for name in ("ip_blocks", "geo_places", "lookup_requests")
    }
    return write_tables(folder, **(tables | {table: transform(tables[table])}))


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_distinct_addresses_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    addresses = defaultdict(set)
    for country, day, ip_num in run_exact_query(
        data_dir,
        f"SELECT DISTINCT country_name, day, ip_num FROM {FOUND_WITH_COUNTRY_SQL}",
    ):
        addresses[country, day].add(ip_num)
    estimates = collect_rows(plans.approx_distinct_addresses(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(addresses)
    for country, day, day_estimate, week_estimate in estimates:
        week_addresses = set().union(
            *(
                addresses.get((country, day - dt.timedelta(days=lag)), ())
                for lag in range(7)
            )
        )
        assert day_estimate == pytest.approx(
            len(addresses[country, day]), rel=0.05, abs=2
        )
        assert week_estimate == pytest.approx(len(week_addresses), rel=0.05, abs=2)


def test_weekly_estimates_reuse_stored_sketches(spark, awkward_dir, tmp_path):
    def filter_recent_requests(rows):
        return [row for row in rows if row["ts"] >= utc_timestamp("2024-01-11T00:00")]

    output_dir = f"{tmp_path}/output"
    estimates = plans.approx_distinct_addresses(
        spark, awkward_dir, output_dir
    ).toArrow()
    truncated_dir = copy_with_modified_table(
        awkward_dir, tmp_path / "tables", "lookup_requests", filter_recent_requests
    )
    assert_same_rows(
        plans.approx_distinct_addresses(spark, truncated_dir, output_dir), estimates
    )


def test_finds_heavy_networks_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    ts = utc_timestamp("2024-01-01T23:59:59")
    counts = Counter(
        {f"{20 + n // 65536}.{n // 256 % 256}.{n % 256}": 1 for n in range(90_000)}
    )
    counts.update({f"1.1.{n}": 40 + 4 * n for n in range(60)})
    ips = [f"{network}.9" for network in counts.elements()] + ["junk"] * 500
    random.Random(1).shuffle(ips)
    data_dir = write_tables(
        tmp_path, lookup_requests=[(n, ts, ts, None, ip) for n, ip in enumerate(ips)]
    )

    total = counts.total()
    heavy_hitters = {
        row[1].removesuffix(".0/24"): row
        for row in collect_rows(plans.approx_heavy_networks(spark, data_dir))
    }
    assert {
        network for network, count in counts.items() if count >= 0.002 * total
    } <= set(heavy_hitters)
    for network, (day, _, estimate, day_requests) in heavy_hitters.items():
        assert (day, day_requests) == (ts.date(), total)
        assert (
            counts[network] >= 0.001 * total
            and abs(estimate - counts[network]) <= 0.001 * total
        )


def test_move_distance_quantiles_are_within_rank_error(spark, data_dir):
    distances_by_day = defaultdict(list)
    query = """SELECT b.snapshot_date, a.latitude, a.longitude, b.latitude AS to_latitude, b.longitude AS to_longitude
               FROM networks a JOIN block_days d USING (snapshot_date)
               JOIN networks b ON b.snapshot_date = d.next_date AND b.canonical_network = a.canonical_network
               WHERE a.has_coordinates AND b.has_coordinates
                 AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)"""
    for day, *coordinates in run_exact_query(data_dir, query):
        distances_by_day[day].append(
            plain.distance_km(coordinates[:2], coordinates[2:])
        )
    estimates = collect_rows(plans.approx_move_distances(spark, data_dir))
    assert {day: num_moves for day, num_moves, *_ in estimates} == {
        day: len(distances) for day, distances in distances_by_day.items()
    }
    for day, num_moves, *quantiles in estimates:
        distances = sorted(distances_by_day[day])
        for q, km in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.01) * num_moves), 1)
            max_rank = min(math.ceil((q + 0.01) * num_moves), num_moves)
            assert (
                distances[min_rank - 1] - 1e-6 <= km <= distances[max_rank - 1] + 1e-6
            )


def test_stratified_sample_is_uniform_weighted_and_deterministic(
    spark, sample_dir, tmp_path
):
    population = defaultdict(set)
    sampled = defaultdict(list)
    for *request, country in run_exact_query(
        sample_dir,
        f"SELECT request_id, ts, ip, country_name FROM {FOUND_WITH_COUNTRY_SQL}",
    ):
        population[country].add(tuple(request))
    sample = collect_rows(plans.sample_requests_by_country(spark, sample_dir, seed=3))
    for *request, country, weight in sample:
        sampled[country].append(tuple(request))
        assert weight == pytest.approx(
            len(population[country]) / min(len(population[country]), 100)
        )
    for country, requests in population.items():
        assert (
            len(sampled[country])
            == len(requests & set(sampled[country]))
            == min(len(requests), 100)
        )
        timestamps = sorted(ts for _, ts, _ in requests)
        assert np.mean(
            [ts < timestamps[len(timestamps) // 2] for _, ts, _ in sampled[country]]
        ) == pytest.approx(0.5, abs=0.25)

    reordered_dir = copy_with_modified_table(
        sample_dir, tmp_path, "lookup_requests", lambda rows: rows[::-1] + rows[:5000]
    )
    assert_same_rows(
        plans.sample_requests_by_country(spark, reordered_dir, seed=3), sample
    )
    assert set(
        collect_rows(plans.sample_requests_by_country(spark, sample_dir, seed=4))
    ) != set(sample)


def test_server_sites(spark, data_dir):
    weights = Counter(
        run_exact_query(data_dir, "SELECT latitude, longitude FROM mapped")
    )
    assert_valid_sites(collect_rows(plans.server_sites(spark, data_dir)), weights, 8)


def test_country_median_points(spark, data_dir):
    points = defaultdict(list)
    located_blocks_sql = "current_blocks JOIN current_places USING (geoname_id) WHERE has_coordinates AND country_name IS NOT NULL"
    for country, *point in run_exact_query(
        data_dir, f"SELECT country_name, latitude, longitude FROM {located_blocks_sql}"
    ):
        points[country].append(tuple(point))
    medians = collect_rows(plans.country_median_points(spark, data_dir))
    assert {country: num_blocks for country, num_blocks, *_ in medians} == {
        country: len(country_points) for country, country_points in points.items()
    }
    for country, _, *center, mean_km in medians:
        assert mean_km == pytest.approx(
            np.mean([plain.distance_km(center, point) for point in points[country]]),
            abs=1e-3,
        )
        assert mean_km <= search_min_mean_distance(points[country]) * 1.001 + 1e-6


LABELLED_BLOCKS_SQL = """
    SELECT block_ord, own.country_name AS label, registered.country_name AS registered,
           CASE WHEN label IS NULL THEN 'unknown' WHEN range_start // size % 5 = 0 THEN 'test' ELSE 'train' END AS role
    FROM current_blocks b
    LEFT JOIN current_places own ON own.geoname_id = b.geoname_id
    LEFT JOIN current_places registered ON registered.geoname_id = b.registered_country_geoname_id
    WHERE size > 0"""


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_country_prediction_outperforms_registered_country_baseline(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    blocks = {
        block_ord: rest
        for block_ord, *rest in run_exact_query(data_dir, LABELLED_BLOCKS_SQL)
    }
    predictions = collect_rows(
        plans.predict_block_country(spark, data_dir, str(tmp_path))
    )
    expected_roles = [
        (block_ord, role) for block_ord, (*_, role) in blocks.items() if role != "train"
    ]
    assert_same_rows([row[:2] for row in predictions], expected_roles)
    assert {row[2] for row in predictions} <= {
        label for label, _, role in blocks.values() if role == "train"
    }
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)

    test_rows = [
        (predicted, *blocks[block_ord][:2])
        for block_ord, role, predicted, _ in predictions
        if role == "test"
    ]
    accuracy = np.mean([predicted == label for predicted, label, _ in test_rows])
    assert (
        accuracy
        >= np.mean([registered == label for _, label, registered in test_rows]) + 0.1
    )
    assert read_report(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_held_out_block_locations_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    test_block_ords = {
        block_ord
        for block_ord, *_, role in run_exact_query(awkward_dir, LABELLED_BLOCKS_SQL)
        if role == "test"
    }
    (other_id,) = run_exact_query(
        awkward_dir,
        "SELECT min(geoname_id) FROM current_places WHERE country_name IS NOT NULL",
    )[0]
    overrides = {"geoname_id": other_id, "latitude": 1.0, "postal_code": "0"}
    modified_dir = copy_with_modified_table(
        awkward_dir,
        tmp_path,
        "ip_blocks",
        lambda rows: [
            r | overrides if r["block_ord"] in test_block_ords else r for r in rows
        ],
    )
    assert_same_rows(
        plans.predict_block_country(spark, modified_dir),
        plans.predict_block_country(spark, awkward_dir).toArrow(),
    )


def test_move_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, large_dir, tmp_path
):
    query_template = "SELECT canonical_network, geoname_id FROM networks JOIN block_days USING (snapshot_date) WHERE age = {}"
    before, after = (
        dict(run_exact_query(large_dir, query_template.format(age))) for age in (2, 1)
    )
    scores = collect_rows(plans.predict_block_moves(spark, large_dir, str(tmp_path)))
    assert_same_rows([row[:2] for row in scores], before.items())

    positive_scores, negative_scores = (
        np.array(
            [
                p
                for network, _, p in scores
                if network in after and (before[network] != after[network]) == has_moved
            ]
        )
        for has_moved in (True, False)
    )
    auc = np.mean(
        [
            np.mean(p > negative_scores) + np.mean(p == negative_scores) / 2
            for p in positive_scores
        ]
    )
    assert auc >= 0.7
    assert (
        0.7
        < (positive_scores.sum() + negative_scores.sum()) / len(positive_scores)
        < 1.4
    )
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_current_snapshot_does_not_leak_into_move_scores(spark, awkward_dir, tmp_path):
    def mask_current_snapshot(rows):
        latest_date = max(row["snapshot_date"] for row in rows)
        return [
            (
                row | {"geoname_id": 5, "accuracy_radius": 1}
                if row["snapshot_date"] == latest_date
                else row
            )
            for row in rows[::-1]
        ]

    modified_dir = copy_with_modified_table(
        awkward_dir, tmp_path, "ip_blocks", mask_current_snapshot
    )
    scores = sorted(collect_rows(plans.predict_block_moves(spark, awkward_dir)))
    assert scores and scores == sorted(
        collect_rows(plans.predict_block_moves(spark, modified_dir))
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    counts = Counter(
        run_exact_query(
            large_dir, f"SELECT country_name, epoch_hour FROM {FOUND_WITH_COUNTRY_SQL}"
        )
    )
    ((train_start, test_start),) = run_exact_query(
        large_dir,
        "SELECT min(epoch_hour) // 24 * 24, max(epoch_hour) // 24 * 24 - 24 FROM requests",
    )
    train_counts = Counter(
        country for country, hour in counts.elements() if hour < test_start
    )
    rows = [
        (c, int(ts.timestamp()) // 3600, *rest)
        for c, ts, *rest in collect_rows(
            plans.forecast_country_traffic(spark, large_dir)
        )
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (c, h, counts[c, h])
            for c in train_counts
            for h in range(test_start, test_start + 48)
        ],
    )
    total_abs_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert total_abs_error <= 0.7 * sum(
        abs(actual - train_counts[country] / (test_start - train_start))
        for country, _, actual, _ in rows
    )


def test_held_out_days_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    def add_last_day_spike(rows):
        return (
            rows
            + [
                max(rows, key=lambda row: row["ts"])
                | {"ip": "10.0.0.77", "request_id": 10**6}
            ]
            * 500
        )

    modified_dir = copy_with_modified_table(
        awkward_dir, tmp_path, "lookup_requests", add_last_day_spike
    )
    forecast = (
        plans.forecast_country_traffic(spark, awkward_dir).drop("actual").toArrow()
    )
    assert min(forecast["forecast"].to_pylist()) >= 0
    assert_same_rows(
        plans.forecast_country_traffic(spark, modified_dir).drop("actual"), forecast
    )


def test_injected_scanner_bot_and_proxy_rank_as_top_anomalies(
    spark, sample_dir, tmp_path
):
    # Add synthetic anomalous traffic from three networks to the normal traffic.
    def inject_anomalies(rows):
        start = utc_timestamp("2024-03-01T00:00")
        minute = dt.timedelta(minutes=1)
        anomalies = [
            (start + 90 * n * minute, 1 - n // 25, f"240.0.1.{n}") for n in range(250)
        ]
        anomalies += [(start + n * minute / 60, None, "240.0.2.1") for n in range(600)]
        anomalies += [
            (start + 70 * n * minute, -100 - n, "240.0.3.1") for n in range(150)
        ]
        return rows + [
            (n, ts, ts, visitor_id, ip)
            for n, (ts, visitor_id, ip) in enumerate(anomalies)
        ]

    data_dir = copy_with_modified_table(
        sample_dir, tmp_path, "lookup_requests", inject_anomalies
    )
    ranking = sorted(collect_rows(plans.detect_unusual_networks(spark, data_dir)))
    assert [row[0] for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row[6] for row in ranking] == sorted(
        (row[6] for row in ranking), reverse=True
    )
    top_labels = {row[1]: row[7] for row in ranking[:10]}
    assert [top_labels.get(f"240.0.{n}.0/24") for n in (1, 2, 3)] == [
        "scanner",
        "bot",
        "proxy",
    ]
    assert np.mean([row[7] == "normal" for row in ranking]) > 0.9
