"""Geospatial analysis of requests. Each request takes its matched block's coordinates, regardless of geoname ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.geo import has_coordinates
from ipatlas.functions.ipv4 import filter_valid_addresses, with_ip_num
from ipatlas.operators.clustering import choose_sites
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.ordering import top_n_rows
from ipatlas.operators.proximity import join_within_radius
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint

POINT_COLUMNS = ("latitude", "longitude")


def attach_coordinates(
    tables: Tables, addresses: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add the coordinates of the block matching each ``ip_num``, dropping rows without valid coordinates."""
    return (
        tables.block_index(*POINT_COLUMNS)
        .attach(addresses, distinct)
        .filter(has_coordinates())
    )


def traffic_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Count requests and distinct addresses per grid cell at each zoom level, for a heat map."""
    tables = Tables(spark, data_dir)
    zoom_levels_sql = ", ".join(f"{zoom:d}" for zoom in cells_per_degree)
    # Each address maps to a single point, so distinct address counts are additive from points to cells.
    return (
        attach_coordinates(
            tables,
            filter_valid_addresses(tables.requests).groupBy("ip_num").count(),
            distinct=True,
        )
        .selectExpr("*", f"explode(array({zoom_levels_sql})) AS cells_per_degree")
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(latitude * cells_per_degree)) AS lat_index"),
            F.expr("int(floor(longitude * cells_per_degree)) AS lon_index"),
        )
        .agg(F.expr("sum(count) AS requests"), F.expr("count(*) AS addresses"))
    )


def hotspot_catchment(
    spark: SparkSession, data_dir: str, hotspots: int = 100, radius_km: float = 100
) -> DataFrame:
    """Return the top points by request count, with the requests and distinct visitors within ``radius_km`` of each."""
    tables = Tables(spark, data_dir)
    visits = checkpoint(
        attach_coordinates(tables, with_ip_num(tables.requests))
        .groupBy(*POINT_COLUMNS, "visitor_id")
        .count()
    )
    points = visits.groupBy(*POINT_COLUMNS).agg(F.expr("sum(count) AS own_requests"))
    top_points = top_n_rows(points, [F.desc("own_requests"), *POINT_COLUMNS], hotspots)
    # Compute distances once per distinct point rather than once per visit.
    catchments = LookupTable.stored(
        join_within_radius(points.select(*POINT_COLUMNS), top_points, radius_km).drop(
            "distance_km"
        )
    )
    return (
        catchments.attach(visits, POINT_COLUMNS, how="inner")
        .groupBy("position", "center_latitude", "center_longitude", "own_requests")
        .agg(
            F.expr("sum(count) AS nearby_requests"),
            F.expr("count(DISTINCT visitor_id) AS nearby_visitors"),
        )
        .withColumnsRenamed({f"center_{name}": name for name in POINT_COLUMNS})
    )


def server_sites(
    spark: SparkSession, data_dir: str, sites: int = 8, seed: int = 0
) -> DataFrame:
    """Propose server sites by clustering request locations, numbered in descending order of requests served."""
    tables = Tables(spark, data_dir)
    points = (
        attach_coordinates(tables, with_ip_num(tables.requests))
        .groupBy(*POINT_COLUMNS)
        .agg(F.expr("count(*) AS weight"))
    )
    return choose_sites(points, sites, seed).withColumnRenamed("weight", "requests")
