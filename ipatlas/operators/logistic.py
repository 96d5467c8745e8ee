"""Logistic regression on SQL feature expressions, and evaluation of predicted probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.storage import checkpoint

# Coefficients are rounded to this many decimals so that floating-point summation order does not affect the scores.
_DECIMALS = 5
_AUC_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one coefficient per feature. Each feature is a SQL expression that must never be null."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 1e-3,
    ) -> LogisticModel:
        """Fit to a boolean SQL label. Identical feature vectors are pre-aggregated to keep each iteration cheap."""
        features_sql = ", ".join(f"double({feature})" for feature in features)
        aggregated_df = training_df.groupBy(
            F.expr(f"array({features_sql}) AS values")
        ).agg(F.expr(f"avg(double({label})) AS label"), F.expr("count(*) AS count"))
        # A pseudocount of 0.5 per class keeps the fit finite when the data is empty or has only one class.
        prior_df = training_df.sparkSession.sql(
            f"SELECT array_repeat(0D, {len(features)}), explode(array(0D, 1D)), 0.5D"
        )
        weighted_df = aggregated_df.union(prior_df).select(
            array_to_vector("values").alias("features"), "label", "count"
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=reg_param, tol=1e-7
        )
        model = regression.fit(checkpoint(weighted_df.hint("rebalance")))
        coefficients = np.round(model.coefficients.toArray(), _DECIMALS).tolist()
        return cls(round(model.intercept, _DECIMALS), dict(zip(features, coefficients)))

    def probability(self) -> Column:
        """Return the predicted probability as a column. The input must have the columns the features reference."""
        terms = (
            f"({weight!r}D) * double({feature})"
            for feature, weight in self.coefficients.items()
        )
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


def evaluate_predictions(
    df: DataFrame, probability: str, label: str
) -> dict[str, float | None]:
    """Compute ROC AUC from a 10,001-bin histogram, plus actual and expected positives to check calibration."""
    histogram_df = df.groupBy(F.expr(f"floor({probability} * {_AUC_BINS}) AS bin")).agg(
        F.expr(f"count_if({label})"),
        F.expr(f"count_if(NOT ({label}))"),
        F.expr(f"sum({probability})"),
    )
    _, positives, negatives, expected_positives = (
        np.array(sorted(histogram_df.collect()), dtype=float).reshape(-1, 4).T
    )
    num_pairs = positives.sum() * negatives.sum()
    return {
        "examples": int(positives.sum() + negatives.sum()),
        "positives": int(positives.sum()),
        "expected_positives": float(expected_positives.sum()),
        "area_under_roc": (
            float(positives @ (np.cumsum(negatives) - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
    }
