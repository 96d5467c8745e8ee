"""Test that jobs reading the request log keep scalable physical plans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ipatlas import Tables, plans
from ipatlas.functions.utc import on_utc_days, utc_day
from ipatlas.operators.as_of import prune_snapshots
from ipatlas.operators.locate import BlockIndex
from ipatlas.operators.snapshots import Snapshots
from ipatlas.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import make_df

# Request log columns that each job should read after column pruning.
EXPECTED_COLUMNS_READ = {
    "locate_as_of": {"request_id", "ts", "ip"},
    "locate_longest_prefix": {"request_id", "ip"},
    "filter_in_networks": {"request_id", "ip"},
    "traffic_rollup": {"visitor_id", "ip"},
    "local_hour_profile": {"ts", "ip"},
    "block_usage": {"ts", "ip"},
    "traffic_grid": {"ip"},
    "approx_heavy_networks": {"ts", "ip"},
    "impossible_travel": {"request_id", "ts", "visitor_id", "ip"},
}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS_READ)
def test_plan_scans_log_once_and_avoids_unscalable_operators(spark, sample_dir, job):
    plan = get_physical_plan(getattr(plans, job)(spark, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "lookup_requests" in line)
    assert (
        set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))
        == EXPECTED_COLUMNS_READ[job]
    )
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)


def test_country_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(plans.sample_requests_by_country(spark, sample_dir)),
    )


def test_impossible_travel_shuffles_full_log_once(spark, sample_dir):
    plan = get_physical_plan(plans.impossible_travel(spark, sample_dir))
    plan_above_scan = plan[: plan.index("lookup_requests")]
    second_shuffle, first_shuffle = (
        match.start() for match in re.finditer("Exchange hash", plan_above_scan)
    )
    assert re.search(
        r"Filter .*isnotnull\(slice", plan_above_scan[second_shuffle:first_shuffle]
    )


def test_parsed_blocks_are_materialized_before_lookup(spark, sample_dir):
    assert "ip_blocks" not in get_physical_plan(
        plans.locate_requests(spark, sample_dir)
    )


def test_stale_answer_rates_avoids_exploding_addresses_by_snapshot(spark, sample_dir):
    plan = get_physical_plan(plans.stale_answer_rates(spark, sample_dir))
    assert "Join" not in plan and not any(
        "ip_num" in line for line in plan.splitlines() if "Generate" in line
    )


def test_day_filter_is_pushed_down_to_scan(spark, sample_dir):
    requests_df = Tables(spark, sample_dir).requests
    day = dt.date(2024, 3, 1)
    filtered_df = requests_df.filter(on_utc_days("ts", [day]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,",
        get_physical_plan(filtered_df),
    )
    assert filtered_df.count() == requests_df.filter(utc_day("ts") == day).count() > 0


def test_prune_snapshots_keeps_only_effective_snapshots(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    requests_df = tables.requests.filter(on_utc_days("ts", [tables.blocks.dates[2]]))
    (blocks,) = prune_snapshots(requests_df, "ts", tables.blocks)
    assert blocks.dates == tables.blocks.dates[
        1:3
    ] and "In(snapshot_date" in get_physical_plan(blocks.rows)


def test_unchanged_range_is_indexed_once_across_consecutive_snapshots(spark):
    geoname_ids_by_network = {
        "1.0.0.0/24": [1, 1, 1, 1],
        "2.0.0.0/24": [2, 2, 3, 2],
        "3.0.0.0/24": [4, None, 4, 4],
    }
    rows = [
        {
            "block_ord": 10 * day + geoname_id,
            "snapshot_date": dt.date(2024, 1, day**2),
            "network": network,
        }
        | {"geoname_id": geoname_id}
        for network, geoname_ids in geoname_ids_by_network.items()
        for day, geoname_id in enumerate(geoname_ids, 1)
        if geoname_id
    ]
    index = BlockIndex.build_dated(
        Snapshots(make_df(spark, SCHEMAS["ip_blocks"], rows)), "day"
    )
    validity_df = index.ranges.rows.selectExpr(
        "geoname_id", "day(_since)", "day(_until)"
    )
    assert_same_rows(
        validity_df,
        [(1, 1, 16), (2, 1, 4), (3, 9, 9), (2, 16, 16), (4, 1, 1), (4, 9, 16)],
    )
