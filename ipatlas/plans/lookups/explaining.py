"""Jobs that explain lookup results for each distinct address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import (
    NAME_COLUMNS,
    NOT_FOUND,
    fill_not_found,
    lookup_status,
)
from ipatlas.functions.ipv4 import filter_valid_addresses, filter_valid_networks
from ipatlas.operators.as_of import build_dated_place_index
from ipatlas.operators.containment import cidr_join
from ipatlas.operators.locate import ANSWER_COLUMNS, Locator
from ipatlas.operators.ordering import add_row_numbers, rank_in_slices
from ipatlas.operators.ranges import (
    diff_ranges,
    sum_weights_in_ranges,
    resolve_block_ranges,
)
from ipatlas.operators.snapshots import Snapshots, date_literal_sql
from ipatlas.session import run_in_parallel
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint, checkpoint_with_stats

_SLICE_SHIFT_BITS = 16
_ANSWER_STRUCT_SQL = f"struct({', '.join(ANSWER_COLUMNS)})"


def matching_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current block that contains each requested address, ranked in file order.

    Rank 1 is the block used for the lookup. An unmatched address gets a single row with rank 0.
    """
    tables = Tables(spark, data_dir)
    addresses = checkpoint(
        filter_valid_addresses(tables.requests).select("ip_num").distinct()
    )
    blocks = filter_valid_networks(
        tables.blocks.current.select("block_ord", "network", "geoname_id")
    )
    blocks = blocks.drop("range_end", "has_host_bits")
    # A network may be listed millions of times, so rank matches in slices of 65,536 consecutive blocks to limit skew.
    sliced = add_row_numbers(blocks, ["block_ord"], "slice").withColumn(
        "slice", F.shiftright("slice", _SLICE_SHIFT_BITS)
    )
    matches = checkpoint(cidr_join(addresses, sliced).drop("prefix_len"))
    ranked = rank_in_slices(matches, ["ip_num"], "slice", "block_ord", "match_rank")
    matched = ranked.selectExpr(
        "ip_num", "int(match_rank) AS match_rank", "block_ord", "network", "geoname_id"
    )
    unmatched = addresses.join(
        matches.select("ip_num").distinct(), "ip_num", "left_anti"
    )
    return matched.unionByName(
        unmatched.selectExpr("ip_num", "0 AS match_rank"), allowMissingColumns=True
    )


def changed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested addresses whose status or place names changed in the latest refresh, with request counts."""
    tables = Tables(spark, data_dir)
    blocks, places = tables.blocks, tables.places
    old_locator, new_locator = run_in_parallel(
        spark, lambda: Locator.build(blocks.previous, places.previous), tables.locator
    )
    addresses = (
        filter_valid_addresses(tables.requests)
        .groupBy("ip_num")
        .agg(F.expr("count(*) AS requests"))
    )
    old_results = old_locator.answer(addresses).selectExpr(
        "ip_num", "requests", f"{_ANSWER_STRUCT_SQL} AS old"
    )
    compared = new_locator.answer(old_results).selectExpr(
        "ip_num", "requests", "old", f"{_ANSWER_STRUCT_SQL} AS new"
    )
    field_aliases = {
        "lookup_status": "status",
        "country_name": "country_name",
        "city_name": "city_name",
    }
    output_cols = (
        f"{side}.{field} AS {side}_{alias}"
        for field, alias in field_aliases.items()
        for side in ("old", "new")
    )
    return compared.filter("old != new").selectExpr("ip_num", "requests", *output_cols)


def stale_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of missed refreshes: per earlier release, count the valid requests with a stale result.

    A release is a blocks snapshot plus the places in effect on its date. A result is stale if its status or any place
    name differs from the current release; ``wrong_country_requests`` counts the requests whose country differs.

    Releases are diffed by range. Only the differing ranges are matched to addresses, in one sweep for all releases.
    """
    tables = Tables(spark, data_dir)
    addresses = (
        filter_valid_addresses(tables.requests)
        .groupBy("ip_num")
        .agg(F.expr("count(*) AS weight"))
    )
    (addresses, totals), result_ranges = run_in_parallel(
        spark,
        lambda: checkpoint_with_stats(addresses, requests="coalesce(sum(weight), 0)"),
        lambda: checkpoint(_build_answer_ranges(tables.blocks, tables.places)),
    )
    *earlier_dates, latest_date = map(date_literal_sql, tables.blocks.dates or [None])
    explode_dates_sql = f"explode(CAST(array({', '.join(earlier_dates)}) AS ARRAY<DATE>)) AS snapshot_date"
    current = result_ranges.filter(f"snapshot_date = {latest_date}").selectExpr(
        "* EXCEPT (snapshot_date)", explode_dates_sql
    )
    stale = diff_ranges(
        result_ranges.filter(f"snapshot_date < {latest_date}"),
        current,
        ["snapshot_date"],
    )
    old_country, new_country = (
        f"IF({side} IS NULL, '{NOT_FOUND}', {side}.country_name)"
        for side in ("old", "new")
    )
    stale = stale.selectExpr(
        "*", f"{old_country} IS DISTINCT FROM {new_country} AS wrong_country"
    )
    return (
        spark.sql(f"SELECT {explode_dates_sql}, {totals['requests']}L AS requests")
        .filter("requests > 0")
        .unionByName(
            sum_weights_in_ranges(stale, addresses, ["snapshot_date", "wrong_country"]),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_date")
        .agg(
            F.expr("max(requests) AS requests"),
            F.expr("coalesce(sum(weight), 0) AS stale_requests"),
            F.expr("sum(IF(wrong_country, weight, 0)) AS wrong_country_requests"),
        )
        .filter("requests IS NOT NULL")
        .selectExpr("*", "stale_requests / requests AS stale_share")
    )


def _build_answer_ranges(blocks: Snapshots, places: Snapshots) -> DataFrame:
    """Return each release's disjoint ranges, with the full lookup result in ``claim``.

    The latest release always uses the latest places snapshot.
    """
    latest_blocks_date, latest_places_date = (
        date_literal_sql(max(table.dates, default=None)) for table in (blocks, places)
    )
    is_latest = F.expr(f"snapshot_date = {latest_blocks_date}")
    places_date = F.when(is_latest, F.expr(latest_places_date)).otherwise(
        places.in_force("snapshot_date")
    )
    ranges = resolve_block_ranges(blocks.rows, by=["snapshot_date"]).withColumn(
        "places_date", places_date
    )
    located = (
        build_dated_place_index(places, NAME_COLUMNS)
        .attach(ranges)
        .withColumn("ip_num", F.col("range_start"))
    )
    results = fill_not_found(located.withColumn("lookup_status", lookup_status()))
    return results.selectExpr(
        "snapshot_date", "range_start", "range_end", f"{_ANSWER_STRUCT_SQL} AS claim"
    )
