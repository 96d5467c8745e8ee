"""Predict which networks will be reassigned to a different place in the next release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipatlas.functions.ipv4 import cidr_text
from ipatlas.operators.changes import pair_consecutive_versions
from ipatlas.operators.logistic import LogisticModel, evaluate_predictions
from ipatlas.operators.ranges import deduplicate_networks
from ipatlas.operators.snapshots import Snapshots, date_literal_sql
from ipatlas.session import create_empty_df
from ipatlas.sources.reports import write_report
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint, new_folder_path

_NETWORK_KEY = ["range_start", "prefix_len"]
_ATTRIBUTE_COLUMNS = ("geoname_id", "accuracy_radius", "is_anonymous_proxy")
# Encode the radius as threshold indicators, since its effect on the risk may be non-linear.
_FEATURES = (
    *(f"(accuracy_radius >= {2**power}) IS TRUE" for power in range(3, 10)),
    "accuracy_radius IS NULL",
    "coalesce(geoname_id, 0) = 0",
    "is_anonymous_proxy <=> 1",
    "least(earlier_moves, 3)",
)


def predict_block_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each network in the previous snapshot changes geoname ID in the current one.

    Lookups for high-risk networks should use a shorter cache TTL. The current snapshot is held out and used only
    for the evaluation report in ``output_dir``. The result is empty if there are fewer than three snapshots.
    """
    blocks = Tables(spark, data_dir).blocks
    if len(blocks.dates) < 3:
        return create_empty_df(
            spark, "network STRING, geoname_id BIGINT, move_probability DOUBLE"
        )
    scores = score_moves(blocks.limited_to(*blocks.dates[:-1]))

    outcomes = deduplicate_networks(blocks.current, ["geoname_id"]).selectExpr(
        *_NETWORK_KEY, "geoname_id AS next_id"
    )
    label_sql = "geoname_id IS DISTINCT FROM next_id"
    metrics = evaluate_predictions(
        scores.join(outcomes, _NETWORK_KEY), "move_probability", label_sql
    )
    write_report(spark, output_dir or new_folder_path(spark, "block-moves"), **metrics)
    return scores.select(
        cidr_text(*_NETWORK_KEY).alias("network"), "geoname_id", "move_probability"
    )


def score_moves(history: Snapshots) -> DataFrame:
    """Train on consecutive snapshot pairs and predict ``move_probability`` for the latest snapshot's networks."""
    transitions = checkpoint(
        pair_consecutive_versions(history, _ATTRIBUTE_COLUMNS)
        .selectExpr(
            "*",
            "in_old AND in_new AND old_geoname_id IS DISTINCT FROM new_geoname_id AS moved",
        )
        .selectExpr(
            "*",
            "count_if(moved) OVER (PARTITION BY range_start, prefix_len ORDER BY snapshot_date) AS moves",
        )
    )
    training_data = transitions.filter("in_old AND in_new").selectExpr(
        *(f"old_{name} AS {name}" for name in _ATTRIBUTE_COLUMNS),
        "moves - int(moved) AS earlier_moves",
        "moved",
    )
    model = LogisticModel.fit(training_data, _FEATURES, "moved")
    return (
        transitions.filter(
            f"in_new AND snapshot_date = {date_literal_sql(history.latest_date)}"
        )
        .selectExpr(
            *_NETWORK_KEY,
            *(f"new_{name} AS {name}" for name in _ATTRIBUTE_COLUMNS),
            "moves AS earlier_moves",
        )
        .select(
            *_NETWORK_KEY, "geoname_id", model.probability().alias("move_probability")
        )
    )
