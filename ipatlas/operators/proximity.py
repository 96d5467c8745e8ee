"""Exact distance joins between points given by ``latitude`` and ``longitude``.

Points on the unit sphere are binned into a 3D grid of cubes, so the poles and the antimeridian need no special
handling. The coarsest cubes are twice as wide as the search radius, so a search overlaps at most eight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from ipatlas.operators.joins import LookupTable
from ipatlas.storage import checkpoint

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_POINT_COLUMNS = ["latitude", "longitude"]
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 15
_TARGETS_PER_CUBE = 48


def join_within_radius(
    points_df: DataFrame, centers_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every center within ``radius_km`` and add their ``distance_km``.

    The centers' coordinates are renamed to ``center_latitude`` and ``center_longitude``.
    """
    max_chord = _max_chord_length(radius_km)
    center_cubes_df = _explode_to_nearby_cubes(
        centers_df.withColumns(unit_vector()), max_chord
    ).drop(*_AXES)
    center_lookup = LookupTable.stored(
        center_cubes_df.withColumnsRenamed(
            {name: f"center_{name}" for name in _POINT_COLUMNS}
        )
    )
    binned_df = points_df.withColumns(unit_vector()).selectExpr(
        "* EXCEPT (x, y, z)", *_cube_index_exprs(max_chord, 0)
    )
    pairs_df = center_lookup.attach(binned_df, _CUBE_COLUMNS, how="inner").drop(
        *_CUBE_COLUMNS
    )
    distance = distance_km(*_POINT_COLUMNS, "center_latitude", "center_longitude")
    return pairs_df.withColumn("distance_km", distance).filter(
        f"distance_km <= {radius_km}D"
    )


def find_nearest_targets(
    points_df: DataFrame, targets_df: DataFrame, radius_km: float, tie_km: float = 1e-6
) -> DataFrame:
    """Return the nearest ``target_id`` and the minimum ``distance_km`` for each point with a target in ``radius_km``.

    Targets within ``tie_km`` of the minimum are tied, and the lowest ID is chosen. Both inputs must be deduplicated.

    Comparing all points and targets in a cube would be quadratic in dense areas, so cubes are subdivided until each
    holds few targets. At each level, a point's cubes are pruned if they lie entirely beyond its nearest sampled target.
    """
    max_chord = _max_chord_length(radius_km)
    tolerance = 2 * tie_km / EARTH_RADIUS_KM
    targets_df = checkpoint(
        targets_df.select(*_POINT_COLUMNS, "target_id").withColumns(unit_vector())
    )
    candidates_df = _explode_to_nearby_cubes(
        points_df.select(*_POINT_COLUMNS).withColumns(unit_vector()), max_chord
    )
    for level in range(1, _MAX_LEVEL + 1):
        cubes = LookupTable.stored(
            _summarize_cubes(targets_df, max_chord, level),
            fullest="coalesce(max(targets), 0)",
        )
        candidates_df = checkpoint(
            _prune_candidates(
                cubes.attach(candidates_df, _CUBE_COLUMNS, how="inner"),
                max_chord,
                tolerance,
            )
        )
        if cubes.stats["fullest"] <= _TARGETS_PER_CUBE:
            break

    target_columns = (f"{name} AS target_{name}" for name in _POINT_COLUMNS)
    target_lookup = LookupTable.stored(
        targets_df.selectExpr(
            "target_id", *target_columns, *_cube_index_exprs(max_chord, level)
        )
    )
    return (
        target_lookup.attach(candidates_df, _CUBE_COLUMNS, how="inner")
        .select(
            *_POINT_COLUMNS,
            "target_id",
            distance_km(*_POINT_COLUMNS, "target_latitude", "target_longitude").alias(
                "km"
            ),
        )
        .filter(f"km <= {radius_km}D")
        .selectExpr(
            "*", "min(km) OVER (PARTITION BY latitude, longitude) AS distance_km"
        )
        .filter(f"km <= distance_km + {tie_km}D")
        .groupBy(*_POINT_COLUMNS, "distance_km")
        .agg(F.expr("min(target_id) AS target_id"))
    )


def _max_chord_length(radius_km: float) -> float:
    """Return an upper bound on the unit-sphere chord length within the radius, allowing for rounding error."""
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    return radius_km / EARTH_RADIUS_KM + 1e-12


def _cube_index_sql(coordinate: str, max_chord: float, level: int) -> str:
    # Scaling by a power of two is exact, so floor-dividing a cube's index always gives its parent's index.
    return f"floor(({coordinate}) / {2 * max_chord!r}D * {_SPLITS_PER_AXIS**level})"


def _cube_index_exprs(max_chord: float, level: int, prefix: str = "cube") -> list[str]:
    return [
        f"{_cube_index_sql(axis, max_chord, level)} AS {prefix}_{axis}"
        for axis in _AXES
    ]


def _explode_to_nearby_cubes(points_df: DataFrame, max_chord: float) -> DataFrame:
    for axis in _AXES:
        min_index, max_index = (
            _cube_index_sql(f"{axis} {sign} {max_chord!r}D", max_chord, 0)
            for sign in "-+"
        )
        points_df = points_df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS cube_{axis}"
        )
    return points_df


def _summarize_cubes(targets_df: DataFrame, max_chord: float, level: int) -> DataFrame:
    """Return the target count, bounding box and one sample target for each cube at ``level``, keyed by parent cube."""
    child_columns = [f"child_{axis}" for axis in _AXES]
    bounding_box = (
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    )
    return (
        targets_df.selectExpr(
            *_AXES,
            *_cube_index_exprs(max_chord, level - 1),
            *_cube_index_exprs(max_chord, level, "child"),
        )
        .groupBy(*_CUBE_COLUMNS, *child_columns)
        .agg(
            F.expr("count(*) AS targets"),
            F.expr("min(struct(x, y, z)) AS sample"),
            *bounding_box,
        )
    )


def _prune_candidates(
    candidates_df: DataFrame, max_chord: float, tolerance: float
) -> DataFrame:
    box_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    sample_dist_sq = " + ".join(f"pow(sample.{axis} - {axis}, 2)" for axis in _AXES)
    child_keys = (f"child_{axis} AS cube_{axis}" for axis in _AXES)
    return (
        candidates_df.selectExpr(
            *_POINT_COLUMNS,
            *_AXES,
            *child_keys,
            f"sqrt({box_dist_sq}) AS nearest",
            f"sqrt({sample_dist_sq}) AS seen",
        )
        .filter(f"nearest <= {max_chord!r}D")
        .selectExpr("*", "min(seen) OVER (PARTITION BY latitude, longitude) AS best")
        .filter(f"nearest <= best + {tolerance!r}D")
        .select(*_POINT_COLUMNS, *_AXES, *_CUBE_COLUMNS)
    )
