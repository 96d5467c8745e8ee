"""Executor-side code for geometric medians. This module is serialized with the task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_NUM_CANDIDATE_STARTS = 48
_NUM_DESCENTS = 3
_MAX_STEPS = 200
_STEP_FACTORS = 4.0 ** np.arange(-3, 3)
_SAME_POINT_TOLERANCE = 1e-12


def solve_cell_median(cells: pa.Table) -> pa.Table:
    """Compute the weighted median of one group's cell centroids and its mean angular distance to them.

    ``angle`` is the group's exact mean angular distance to the current estimate, around which the cells were built.
    """
    weights = cells["weight"].to_numpy()
    normalized_weights = weights / weights.sum()
    points = _normalize(np.column_stack([cells[axis].to_numpy() for axis in "xyz"]))
    median, lowest_angle = spherical_median(points, normalized_weights)
    metrics = {
        "weight": [int(weights.sum())],
        "angle": [cells["angle"].to_numpy().sum() / weights.sum()],
        "lowest_angle": [lowest_angle],
    }
    next_estimate = {f"next_{axis}": [value] for axis, value in zip("xyz", median)}
    group_columns = {
        name: cells[name].slice(0, 1)
        for name in ("group_key", "center_latitude", "center_longitude")
    }
    return pa.table(group_columns | metrics | next_estimate)


def spherical_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the unit vector that minimizes the weighted mean angular distance to the points, and that distance.

    Points spanning more than a hemisphere can have several local minima, so the descent uses multiple starting points.
    """
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order]
    quantile_indices = np.searchsorted(
        np.cumsum(weights),
        (np.arange(_NUM_CANDIDATE_STARTS) + 0.5) / _NUM_CANDIDATE_STARTS,
    )
    random_starts = _normalize(
        np.random.default_rng(0).normal(size=(_NUM_CANDIDATE_STARTS, 3))
    )
    starts = np.vstack([points[np.unique(quantile_indices)], random_starts])
    best_indices = np.argsort(
        [_angular_distances(start, points) @ weights for start in starts]
    )[:_NUM_DESCENTS]
    return min(
        (_descend(start, points, weights) for start in starts[best_indices]),
        key=lambda result: result[1],
    )


def _descend(
    center: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Iterate to convergence, taking the best of scaled Weiszfeld steps, scaled Newton steps and the nearest point."""
    angles = _angular_distances(center, points)
    for _ in range(_MAX_STEPS):
        tangents = points - np.outer(points @ center, center)
        has_bearing = np.linalg.norm(tangents, axis=1) > _SAME_POINT_TOLERANCE
        candidates = [points[np.argmin(angles)]]
        if has_bearing.any():
            bearings = _normalize(tangents[has_bearing])
            weiszfeld_weights = weights[has_bearing] / angles[has_bearing]
            neg_gradient = weights[has_bearing] @ bearings
            hessian = (
                weiszfeld_weights.sum() * np.eye(3)
                - (bearings.T * weiszfeld_weights) @ bearings
            )
            steps = (
                neg_gradient / weiszfeld_weights.sum(),
                np.linalg.lstsq(hessian, neg_gradient)[0],
            )
            candidates += [
                _normalize(center + factor * step)
                for step in steps
                for factor in _STEP_FACTORS
            ]
        best = min(
            candidates,
            key=lambda candidate: _angular_distances(candidate, points) @ weights,
        )
        best_angles = _angular_distances(best, points)
        if best_angles @ weights >= (angles @ weights) * (1 - 1e-9):
            break
        center, angles = best, best_angles
    return center, float(angles @ weights)


def _angular_distances(center: np.ndarray, points: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(points - center, axis=1) / 2, 1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
