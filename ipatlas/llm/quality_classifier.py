"""Document quality classifier using gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import apply_text_kernel
from ipatlas.llm.kernels.boosting import BoostedTrees
from ipatlas.llm.kernels.statistics import document_statistics, packed_statistics
from ipatlas.storage import materialize_as_parquet


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Train a model to predict ``quality`` (0 or 1) from the texts of up to ``max_examples`` labeled IDs, sampled by hash.

    Only the sampled IDs are broadcast, and only a few dozen features per ID are collected to the driver. Labels that
    are null, are neither 0 nor 1, or have no matching document are excluded. Multiple labels for an ID are averaged.
    If an ID has multiple texts, one is chosen arbitrarily but deterministically. With no training examples, the model
    always predicts 0.5.
    """
    valid_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = materialize_as_parquet(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "quality-examples",
    )
    training_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    training_df = training_df.select(
        "doc_id",
        "label",
        apply_text_kernel(packed_statistics, "BINARY").alias("statistics"),
    )
    examples = sorted(
        training_df.groupBy("doc_id", "label").agg(F.min("statistics")).collect()
    )
    features = np.array([np.frombuffer(example[2], np.float32) for example in examples])
    return BoostedTrees(
        features,
        np.array([example[1] for example in examples]),
        num_trees,
        max_depth,
        learning_rate,
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, based only on the full text.

    Null texts are scored as empty strings. Rows are scored independently, so duplicates get the same score and IDs
    have no effect. Long texts are split into equal chunks of at most 2 MiB and scored on their mean statistics. A
    feature value equal to a split threshold takes the lower branch. Requires no shuffle. Empty input returns no rows.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(document_statistics(texts)))

    return docs.withColumn("quality_score", apply_text_kernel(score_batch, "DOUBLE"))
