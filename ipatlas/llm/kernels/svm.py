"""Linear support vector machines over hashed byte n-grams, organized by language family."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import FOLD_CASE, STRETCH_BYTES

FEATURE_BITS = 12
NUM_FEATURES = (1 << FEATURE_BITS) + 1

_NGRAM_BYTES = (2, 3)
_EPOCHS = 12
_PENALTY = 10.0


def ngram_features(texts: list[bytes]) -> np.ndarray:
    """Return the L2-normalized square roots of each full text's n-gram counts, plus a constant bias feature."""
    features = np.ones((len(texts), NUM_FEATURES), np.float32)
    for row, text in enumerate(texts):
        counts = sum(
            _ngram_counts(text, start) for start in range(-1, len(text), STRETCH_BYTES)
        )
        features[row, :-1] = np.sqrt(counts / counts.sum())
    return features


def _ngram_counts(text: bytes, start: int) -> np.ndarray:
    """Count the hashed n-grams that start in one chunk. The text is padded with a space at index -1 and at its end."""
    stop = start + STRETCH_BYTES + max(_NGRAM_BYTES)
    padded = (
        b" " * (start < 0)
        + text[max(start, 0) : stop].translate(FOLD_CASE)
        + b" " * (stop > len(text))
    )
    windows = np.ndarray(len(padded), "<u4", padded + bytes(3), strides=(1,)).copy()
    counts = 0
    for size in _NGRAM_BYTES:
        valid_windows = windows[: min(len(windows) - size + 1, STRETCH_BYTES)]
        hashes = (
            (valid_windows << 32 - 8 * size) >> 32 - 8 * size | size << 24
        ) * 0x9E3779B1
        counts = counts + np.bincount(
            hashes >> 32 - FEATURE_BITS, minlength=1 << FEATURE_BITS
        )
    return counts


def packed_features(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in ngram_features(texts).astype(np.float16)], pa.binary()
    )


def fit_svm(features: np.ndarray, rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit hinge-loss weights by dual coordinate descent (Hsieh et al., 2008), scaled so that margins are log-odds."""
    weights, duals = np.zeros(features.shape[1], np.float32), np.zeros(len(rows))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(_EPOCHS):
        for index in shuffle(len(rows)).tolist():
            example = features[rows[index]].astype(np.float32) * float(signs[index])
            dual = min(
                max(duals[index] + (1 - example @ weights) / (example @ example), 0),
                _PENALTY,
            )
            if dual != duals[index]:
                weights += np.float32(dual - duals[index]) * example
                duals[index] = dual
    return weights * _fit_platt_slope(
        np.array([features[row] @ weights for row in rows]) * signs
    )


def _fit_platt_slope(margins: np.ndarray) -> np.float32:
    """Grid-search the Platt scaling slope that minimizes log loss against smoothed targets."""
    target = (len(margins) + 1) / (len(margins) + 2)
    slopes = np.geomspace(0.25, 16, 25)
    logits = slopes[:, None] * margins
    loss = target * np.logaddexp(0, -logits) + (1 - target) * np.logaddexp(0, logits)
    return np.float32(slopes[loss.sum(axis=1).argmin()])


class FamilyClassifier:
    """Predicts the language family with one-vs-rest SVMs, then the language within it by one-vs-one voting."""

    def __init__(
        self,
        features: np.ndarray,
        labels: list[str],
        language_to_family: Mapping[str, str],
    ):
        self.languages, classes = np.unique(
            np.array(labels, object), return_inverse=True
        )
        classes_by_family: dict[tuple[str, str], list[int]] = {}
        for index, language in enumerate(self.languages):
            family = (
                ("family", language_to_family[language])
                if language in language_to_family
                else ("alone", language)
            )
            classes_by_family.setdefault(family, []).append(index)
        self.families = list(classes_by_family.values())

        def fit_binary(positive: list[int], negative: list[int]) -> np.ndarray:
            rows = np.flatnonzero(np.isin(classes, positive + negative))
            return fit_svm(
                features, rows, np.where(np.isin(classes[rows], positive), 1, -1)
            )

        all_classes = list(range(len(self.languages)))
        self.family_weights = np.stack(
            [fit_binary(family, all_classes) for family in self.families], axis=1
        )
        pairs = (pair for family in self.families for pair in combinations(family, 2))
        self.pair_weights = {
            (first, second): fit_binary([first], [second]) for first, second in pairs
        }

    def __call__(self, texts: list[bytes]) -> pa.Array:
        features = ngram_features(texts)
        family_probs = _sigmoid(features @ self.family_weights)
        family_ids = family_probs.argmax(axis=1)
        scores = family_probs.max(axis=1) / family_probs.sum(axis=1)
        language_ids = np.zeros(len(texts), np.int64)
        for index, family in enumerate(self.families):
            rows = np.flatnonzero(family_ids == index)
            language_ids[rows], language_probs = self._within(family, features[rows])
            scores[rows] *= language_probs
        columns = [
            pa.array(self.languages[language_ids].tolist(), pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    def _within(
        self, family: list[int], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its minimum pairwise probability, which breaks ties."""
        pair_probs = np.ones((len(features), len(family), len(family)))
        for (i, first), (j, second) in combinations(enumerate(family), 2):
            pair_probs[:, i, j] = _sigmoid(features @ self.pair_weights[first, second])
            pair_probs[:, j, i] = 1 - pair_probs[:, i, j]
        min_probs = pair_probs.min(axis=2)
        predictions = ((pair_probs > 0.5).sum(axis=2) + min_probs / 2).argmax(axis=1)
        return (
            np.array(family)[predictions],
            min_probs[np.arange(len(features)), predictions],
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins.astype(np.float64), -30, 30)))
