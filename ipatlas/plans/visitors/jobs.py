"""Per-visitor jobs. Scanners can heavily skew the data, so no job sorts all of a large visitor's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.geo import distance_km
from ipatlas.functions.ipv4 import filter_valid_addresses
from ipatlas.functions.utc import epoch_hour, utc_day
from ipatlas.operators.components import with_components
from ipatlas.operators.joins import LookupTable
from ipatlas.plans.maps.traffic import POINT_COLUMNS, attach_coordinates
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint

_MICROS_PER_HOUR = 3_600_000_000
_SAMPLED_ROWS_PER_SLICE = 200


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    min_km: float = 500,
    max_km_per_hour: float = 1000,
    slice_rows: int = 500_000,
) -> DataFrame:
    """Find requests that exceed the distance and speed thresholds since the visitor's previous geolocated request.

    The log is shuffled once, by visitor. To handle skew, visitors with more than about ``slice_rows`` requests are
    split into time slices, and only the first and last request of each slice are compared across slices.
    """
    tables = Tables(spark, data_dir)
    requests = attach_coordinates(tables, _get_valid_visitor_requests(tables)).select(
        "request_id", "visitor_id", "ts", *POINT_COLUMNS
    )
    events = (
        _estimate_slice_widths(tables.requests, slice_rows)
        .attach(requests, ["visitor_id"])
        .selectExpr(
            "visitor_id",
            "(unix_micros(ts) - pmod(unix_micros(ts), slice_micros)) AS slice",
            "struct(unix_micros(ts) AS micros, request_id, latitude, longitude) AS here",
        )
        .repartition("visitor_id", "slice")
        .distinct()
    )
    distance = distance_km(
        "previous.latitude", "previous.longitude", "here.latitude", "here.longitude"
    )
    elapsed = F.expr("(here.micros - previous.micros) / 1e6")
    is_impossible = (distance > min_km) & (distance * 3600 > elapsed * max_km_per_hour)

    slice_window = (
        "OVER (PARTITION BY visitor_id, slice ORDER BY here.micros, here.request_id)"
    )
    boundary_window = "OVER (PARTITION BY visitor_id, IF(on_border, NULL, slice) ORDER BY here.micros, here.request_id)"
    return (
        events.selectExpr(
            "*",
            f"lag(here) {slice_window} AS previous",
            f"lead(1) {slice_window} IS NULL AS is_last",
        )
        .selectExpr(
            "*", "slice IS NOT NULL AND (previous IS NULL OR is_last) AS on_border"
        )
        .filter(F.col("on_border") | is_impossible)
        .selectExpr(
            "visitor_id",
            "here",
            f"coalesce(previous, lag(here) {boundary_window}) AS previous",
        )
        .filter(is_impossible)
        .select(
            "here.request_id",
            "visitor_id",
            F.expr("previous.request_id AS previous_request_id"),
            distance.alias("distance_km"),
            elapsed.alias("elapsed_seconds"),
        )
    )


def _estimate_slice_widths(requests: DataFrame, slice_rows: int) -> LookupTable:
    """Estimate ``slice_micros`` for each skewed visitor: the duration of ``slice_rows`` rows at its peak hourly rate.

    Widths are estimated from a sample. They only affect partitioning, so any widths give the same result.
    """
    fraction = min(_SAMPLED_ROWS_PER_SLICE / slice_rows, 1.0)
    sample = (
        requests.select("visitor_id", "ts")
        .filter("visitor_id IS NOT NULL")
        .sample(fraction, seed=0)
    )
    width_expr = f"ceil({_MICROS_PER_HOUR}D * {slice_rows * fraction}D / max(count)) AS slice_micros"
    hourly_counts = sample.groupBy("visitor_id", epoch_hour("ts")).count()
    visitor_stats = hourly_counts.groupBy("visitor_id").agg(
        F.expr("sum(count) AS sampled"), F.expr(width_expr)
    )
    return LookupTable.stored(
        visitor_stats.filter(f"sampled > {slice_rows * fraction}D").drop("sampled")
    )


def visitor_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's home country: the one seen on the most UTC days, with ties broken by requests, then name."""
    tables = Tables(spark, data_dir)
    return (
        tables.locator(["country_name"])
        .found_in_country(_get_valid_visitor_requests(tables))
        .select("request_id", "visitor_id", utc_day("ts").alias("day"), "country_name")
        .distinct()
        .groupBy("visitor_id", "country_name")
        .agg(F.expr("count(DISTINCT day) AS days"), F.expr("count(*) AS requests"))
        .groupBy("visitor_id")
        .agg(
            F.expr(
                "min_by(struct(country_name, days, requests), struct(-days, -requests, country_name)) AS home"
            ),
            F.expr("int(count(*)) AS countries"),
            F.expr("sum(requests) AS requests"),
        )
        .selectExpr(
            "visitor_id",
            "home.country_name AS home_country",
            "int(home.days) AS home_days",
            "countries",
            "requests - home.requests AS away_requests",
        )
    )


def linked_visitors(
    spark: SparkSession, data_dir: str, max_sharing: int = 10
) -> DataFrame:
    """Group visitors into connected components via shared addresses, each identified by its lowest ``visitor_id``.

    Addresses with more than ``max_sharing`` visitors are treated as gateways and produce no edges.
    """
    ip_visitors = checkpoint(
        _get_valid_visitor_requests(Tables(spark, data_dir))
        .select("ip_num", "visitor_id")
        .distinct()
    )
    # Linking each visitor to the address's lowest visitor_id gives the same components as linking all pairs.
    shared_addresses = LookupTable.stored(
        ip_visitors.groupBy("ip_num")
        .agg(F.expr("min(visitor_id) AS dst"), F.expr("count(*) AS visitors"))
        .filter(f"visitors BETWEEN 2 AND {max_sharing:d}")
    )
    edges = shared_addresses.attach(ip_visitors, ["ip_num"], how="inner").selectExpr(
        "visitor_id AS src", "dst"
    )
    visitors = with_components(
        ip_visitors.select("visitor_id").distinct(), "visitor_id", edges
    )
    groups = visitors.groupBy("component").agg(
        F.expr("min(visitor_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return (
        LookupTable.stored(groups)
        .attach(visitors, ["component"])
        .select("visitor_id", "group_id", "group_size")
    )


def _get_valid_visitor_requests(tables: Tables) -> DataFrame:
    return filter_valid_addresses(tables.requests.filter("visitor_id IS NOT NULL"))
