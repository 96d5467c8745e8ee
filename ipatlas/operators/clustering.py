"""Weighted spherical k-means for geographic coordinates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.geo import EARTH_RADIUS_KM, unit_vector
from ipatlas.session import run_in_parallel
from ipatlas.storage import checkpoint

_CONVERGENCE_TOLERANCE_KM = 0.5
_INIT_TRIALS = 8
_MAX_TRIAL_ITERATIONS = 100
# Round degrees to this many decimals (about 0.1 mm) so results do not depend on floating-point summation order.
_DECIMALS = 9
_RESULT_SCHEMA = pa.schema(
    [
        ("site", pa.int32()),
        ("latitude", pa.float64()),
        ("longitude", pa.float64()),
        ("weight", pa.int64()),
        ("mean_distance_km", pa.float64()),
    ]
)

Point = tuple[float, float]


@dataclass(frozen=True)
class _Cluster:
    """A site and aggregates over its assigned points. Squared distances use chord length on the unit sphere."""

    site: Point
    weight: int
    mean: Point
    squared_distance: float
    total_km: float
    farthest: tuple[float, Point]


def choose_sites(points: DataFrame, sites: int, seed: int) -> DataFrame:
    """Cluster distinct weighted points, returning each ``site``, its coordinates, ``weight`` and ``mean_distance_km``.

    Lloyd's algorithm runs over all points until every site is within 500 m of its cluster's centroid. It is
    initialised from either the highest-weight points or a seeded clustering of a one-degree grid, whichever has
    the lower cost. It therefore converges in few iterations and never does worse than the highest-weight points.
    Sites are numbered by descending weight.
    """
    spark = points.sparkSession
    points = checkpoint(
        points.select("latitude", "longitude", "weight").withColumns(unit_vector())
    )
    initializations = run_in_parallel(
        spark,
        partial(_top_points_by_weight, points, sites),
        partial(_init_sites_from_grid, points, sites, seed),
    )
    trials = run_in_parallel(
        spark,
        *(
            partial(_assign_to_clusters, points, centers)
            for centers in initializations
            if centers
        ),
    )
    clusters = min(
        trials,
        key=lambda trial: sum(cluster.squared_distance for cluster in trial),
        default=[],
    )

    while True:
        replacements = _pick_replacement_sites(clusters, sites)
        if not replacements and all(
            _chord_km(cluster.site, cluster.mean) < _CONVERGENCE_TOLERANCE_KM
            for cluster in clusters
        ):
            break
        clusters = _assign_to_clusters(
            points, [cluster.mean for cluster in clusters] + replacements
        )

    ranked_clusters = sorted(
        clusters, key=lambda cluster: (-cluster.weight, cluster.site)
    )
    rows = [
        dict(
            zip(
                _RESULT_SCHEMA.names,
                (
                    rank,
                    *cluster.site,
                    cluster.weight,
                    cluster.total_km / cluster.weight,
                ),
            )
        )
        for rank, cluster in enumerate(ranked_clusters, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RESULT_SCHEMA))


def _assign_to_clusters(points: DataFrame, sites: list[Point]) -> list[_Cluster]:
    """Assign each point to its nearest site in a single pass and return the non-empty clusters."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)"
            for axis, value in zip("xyz", _to_unit_vector(site).tolist())
        )
        for site in sites
    )
    stats_df = (
        points.selectExpr("*", f"array({distances_sql}) AS chords")
        .selectExpr(
            "*",
            "array_min(chords) AS chord",
            "array_position(chords, array_min(chords)) - 1 AS site",
        )
        .groupBy("site")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("array(sum(weight * x), sum(weight * y), sum(weight * z)) AS total"),
            F.expr("sum(weight * chord) AS squared"),
            F.expr(
                f"sum(weight * asin(least(sqrt(chord) / 2, 1))) * {2 * EARTH_RADIUS_KM}D AS km"
            ),
            F.expr("max(struct(chord, latitude, longitude)) AS farthest"),
        )
    )
    return [
        _Cluster(
            sites[site],
            weight,
            _to_lat_lon(vector_sum),
            squared_distance,
            total_km,
            (squared_chord, (latitude, longitude)),
        )
        for site, weight, vector_sum, squared_distance, total_km, (
            squared_chord,
            latitude,
            longitude,
        ) in sorted(stats_df.collect())
    ]


def _pick_replacement_sites(clusters: list[_Cluster], sites: int) -> list[Point]:
    """Return the points farthest from their sites, at most one per cluster, to reseed empty clusters."""
    outliers = sorted((cluster.farthest for cluster in clusters), reverse=True)[
        : sites - len(clusters)
    ]
    return [
        point
        for squared_chord, point in outliers
        if math.sqrt(squared_chord) * EARTH_RADIUS_KM > 1e-6
    ]


def _top_points_by_weight(points: DataFrame, sites: int) -> list[Point]:
    top_df = points.orderBy(F.desc("weight"), "latitude", "longitude").limit(sites)
    return [tuple(row) for row in top_df.select("latitude", "longitude").collect()]


def _init_sites_from_grid(points: DataFrame, sites: int, seed: int) -> list[Point]:
    """Return the centers from the best of several k-means++ runs on a one-degree grid (at most 181 x 361 cells)."""
    sum_exprs = (F.expr(f"sum(weight * {axis}) AS {axis}") for axis in "xyz")
    grid_df = points.groupBy(F.expr("floor(latitude)"), F.expr("floor(longitude)")).agg(
        F.sum("weight"), *sum_exprs
    )
    cells = np.array(sorted(grid_df.collect()), dtype=float)
    if len(cells) <= sites:
        return []
    weights, vector_sums = cells[:, 2], cells[:, 3:]
    vectors = vector_sums / np.linalg.norm(vector_sums, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)

    def run_kmeans() -> np.ndarray:
        centers = vectors[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centers) < sites:
            sampling_weights = weights * np.maximum(
                1 - (vectors @ centers.T).max(axis=1), 1e-15
            )
            centers = np.vstack(
                [
                    centers,
                    vectors[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(_MAX_TRIAL_ITERATIONS):
            cluster_sums = 1e-9 * centers
            np.add.at(cluster_sums, (vectors @ centers.T).argmax(axis=1), vector_sums)
            centers, prev_centers = (
                cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True),
                centers,
            )
            if np.allclose(centers, prev_centers, atol=1e-7):
                break
        return centers

    best_centers = max(
        (run_kmeans() for _ in range(_INIT_TRIALS)),
        key=lambda centers: (vector_sums @ centers.T).max(axis=1).sum(),
    )
    return [_to_lat_lon(center) for center in best_centers]


def _to_unit_vector(point: Point) -> np.ndarray:
    latitude, longitude = np.radians(point)
    return np.array(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _to_lat_lon(vector: Sequence[float]) -> Point:
    x, y, z = vector
    latitude = math.degrees(math.atan2(z, math.hypot(x, y)))
    longitude = math.degrees(math.atan2(y, x))
    return round(latitude, _DECIMALS), round(longitude, _DECIMALS)


def _chord_km(a: Point, b: Point) -> float:
    return (
        float(np.linalg.norm(_to_unit_vector(a) - _to_unit_vector(b))) * EARTH_RADIUS_KM
    )
