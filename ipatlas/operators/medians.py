"""Geometric medians on the sphere: the point that minimizes the mean distance to a group of points."""

from __future__ import annotations

from functools import reduce
from itertools import chain, count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.geo import (
    EARTH_RADIUS_KM,
    vector_to_coordinates,
    distance_km,
    unit_vector,
)
from ipatlas.operators import local_median
from ipatlas.operators.joins import LookupTable
from ipatlas.storage import checkpoint

cloudpickle.register_pickle_by_value(local_median)

_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE_KM = 0.005
# Grid resolution for the first iterations: a cell's distance from the current estimate, in cell widths.
_RESOLUTIONS = (16, 16, 32, 64, 64, 64, 64, 64)
_MIN_ANGLE = 1e-6
_MAX_ANGLE = 0.25
_SOLUTION_SCHEMA = (
    "group_key STRING, center_latitude DOUBLE, center_longitude DOUBLE, weight BIGINT, angle DOUBLE, "
    "lowest_angle DOUBLE, next_x DOUBLE, next_y DOUBLE, next_z DOUBLE"
)


def compute_geometric_medians(df: DataFrame, group_column: str) -> DataFrame:
    """Compute ``weight`` (row count), the median and ``mean_distance_km`` per value of the string ``group_column``.

    Each iteration bins a group's points into cells that are fine near the current estimate and coarse far from
    it. This gives a summary of bounded size, regardless of the point count, that a single task can solve.
    Replacing points with their cell's centroid reduces mean distances, so the solution is both the next estimate
    and a lower bound. A group converges when its estimate is within 0.05% or 5 m of its bound; the rest continue
    with finer cells and no iteration limit. The bound's error is at most the cell width, so every group converges.
    """
    counts_df = df.groupBy(
        F.col(group_column).alias("group_key"), "latitude", "longitude"
    ).agg(F.expr("count(*) AS weight"))
    points_df = checkpoint(counts_df.withColumns(unit_vector()))
    centroids_df = points_df.groupBy("group_key").agg(
        *(F.expr(f"sum(weight * {axis}) AS next_{axis}") for axis in "xyz")
    )
    estimates = LookupTable.stored(centroids_df)
    tolerance_sql = f"greatest(lowest_angle * {_RELATIVE_TOLERANCE}D, {_ABSOLUTE_TOLERANCE_KM / EARTH_RADIUS_KM}D)"
    is_converged = f"angle - lowest_angle <= {tolerance_sql}"
    converged_dfs = []
    for resolution in chain(
        _RESOLUTIONS, (_RESOLUTIONS[-1] << i // 2 for i in count(2))
    ):
        cells_df = _aggregate_by_cell(
            _join_center_estimates(points_df, estimates), resolution
        )
        solutions_df = cells_df.groupBy("group_key").applyInArrow(
            local_median.solve_cell_median, _SOLUTION_SCHEMA
        )
        estimates = LookupTable.stored(
            solutions_df, unsettled=f"count_if(NOT ({is_converged}))"
        )
        converged_dfs.append(estimates.rows.filter(is_converged))
        if estimates.stats["unsettled"] == 0:
            break
        estimates = estimates.with_rows(estimates.rows.filter(f"NOT ({is_converged})"))
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        f"group_key AS {group_column}",
        "weight",
        "center_latitude AS latitude",
        "center_longitude AS longitude",
        f"angle * {EARTH_RADIUS_KM}D AS mean_distance_km",
    )


def _join_center_estimates(points_df: DataFrame, estimates: LookupTable) -> DataFrame:
    """Inner join the points to their group's next estimate and add the angular distance to it as ``angle``."""
    center_columns = (
        column.alias(f"center_{name}")
        for name, column in vector_to_coordinates("next_x", "next_y", "next_z").items()
    )
    centers = estimates.with_rows(estimates.rows.select("group_key", *center_columns))
    distance = distance_km(
        "latitude", "longitude", "center_latitude", "center_longitude"
    )
    return centers.attach(points_df, ["group_key"], how="inner").withColumn(
        "angle", distance / EARTH_RADIUS_KM
    )


def _aggregate_by_cell(points_df: DataFrame, resolution: int) -> DataFrame:
    scale_sql = f"floor(log2(least(greatest(angle, {_MIN_ANGLE}D), {_MAX_ANGLE}D)))"
    cell_columns = (
        F.expr(f"floor({axis} * {resolution} / pow(2, scale)) AS cell_{axis}")
        for axis in "xyz"
    )
    weighted_sums = (
        F.expr(f"sum(weight * {name}) AS {name}") for name in ("x", "y", "z", "angle")
    )
    return (
        points_df.selectExpr("*", f"{scale_sql} AS scale")
        .groupBy(
            "group_key", "center_latitude", "center_longitude", "scale", *cell_columns
        )
        .agg(F.expr("sum(weight) AS weight"), *weighted_sums)
    )
