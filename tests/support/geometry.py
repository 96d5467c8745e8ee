"""Brute-force checks for geometric medians and cluster centers on the sphere."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import plain


def search_min_mean_distance(points: list[tuple[float, float]]) -> float:
    """Approximate the minimum mean distance in km from a center to the points by random search.

    Start with the input points and a global random sample, then resample around the best candidate
    with a shrinking spread.
    """
    vectors = np.array([plain.unit_vector(point) for point in points])
    rng = np.random.default_rng(0)
    candidates = np.vstack([vectors, rng.normal(size=(3000, 3))])
    for spread in 0.7 ** np.arange(45):
        candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
        chord_lengths = np.linalg.norm(candidates[:, None] - vectors, axis=2)
        mean_distances = (2 * 6371 * np.arcsin(np.minimum(chord_lengths / 2, 1))).mean(
            axis=1
        )
        best = candidates[mean_distances.argmin()]
        candidates = np.vstack([best, best + spread * rng.normal(size=(200, 3))])
    return mean_distances.min()


def assert_valid_sites(sites: list[tuple], weights: Counter, num_sites: int) -> None:
    """Assert that each site is the weighted centroid of its nearest points.

    The total cost must also be no higher than with the highest-weight points as centers.
    """

    def compute_cost(centers):
        vectors = np.array([plain.unit_vector(center) for center in centers])
        return sum(
            w * ((vectors - plain.unit_vector(point)) ** 2).sum(axis=1).min()
            for point, w in weights.items()
        )

    centers = [(latitude, longitude) for _, latitude, longitude, _, _ in sites]
    assert [site[0] for site in sites] == list(range(1, num_sites + 1))
    assert [site[3] for site in sites] == sorted(
        (site[3] for site in sites), reverse=True
    )
    for center, (*_, weight, mean_km) in zip(centers, sites):
        cluster = {
            p: w
            for p, w in weights.items()
            if min(centers, key=lambda c: plain.distance_km(p, c)) == center
        }
        weighted_sum = np.array(list(cluster.values())) @ [
            plain.unit_vector(point) for point in cluster
        ]
        assert weight == sum(cluster.values())
        assert (
            np.linalg.norm(
                weighted_sum / np.linalg.norm(weighted_sum) - plain.unit_vector(center)
            )
            * 6371
            < 1
        )
        assert mean_km == pytest.approx(
            sum(w * plain.distance_km(p, center) for p, w in cluster.items()) / weight,
            abs=1e-6,
        )
    assert (
        compute_cost(centers)
        <= compute_cost(
            sorted(weights, key=lambda point: (-weights[point], point))[:num_sites]
        )
        + 1e-15
    )
