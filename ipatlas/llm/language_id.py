"""Hierarchical language identification: predict the language family, then the language within that family."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.llm.corpus import TempColumns, apply_text_kernel
from ipatlas.llm.kernels.svm import NUM_FEATURES, FamilyClassifier, packed_features
from ipatlas.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_LETTER = r"\p{L}"
_OVERSAMPLING = 1.25


def fit_language_model(
    labeled_df: DataFrame,
    max_examples: int = 6000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> FamilyClassifier | None:
    """Train a classifier on ``text`` and ``lang``, using a sample of at most ``max_examples`` full texts.

    The sample is stratified with an equal quota per language and selected by text hash. Only the 8 KB feature vectors
    are collected to the driver. Rows with a null ``lang`` or no letters are excluded, and texts are deduplicated.
    Returns ``None`` if there are no valid examples.
    """
    valid_df = labeled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    hashed_df = valid_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11)
    )
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"max_examples = {max_examples} leaves no example for some of the languages"
        )
    if not lang_counts:
        return None
    quota = max_examples // len(lang_counts)
    sampling_rates = (
        item
        for lang, size in lang_counts
        for item in (lang, _OVERSAMPLING * max(quota, 100) / max(size, 1))
    )
    candidates_df = hashed_df.filter(
        F.col("draw") / 2**53 < F.create_map(*map(F.lit, sampling_rates))[F.col("lang")]
    )
    sample_df = top_n_per_group(
        candidates_df.dropDuplicates(["lang", "draw"]), ["lang"], "draw", quota
    )
    features_df = sample_df.orderBy("lang", "draw").select(
        "lang", apply_text_kernel(packed_features, "BINARY")
    )
    features = np.empty((quota * len(lang_counts), NUM_FEATURES), np.float16)
    labels = []
    for lang, feature_bytes in features_df.toLocalIterator():
        features[len(labels)] = np.frombuffer(feature_bytes, np.float16)
        labels.append(lang)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    return FamilyClassifier(features[: len(labels)], labels, family_by_language)


def identify_language(docs: DataFrame, model: FamilyClassifier | None) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score`` (0 to 1), based only on the full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts when ``model`` is ``None``. Exact
    ties resolve to the first language code in sort order. Rows, including duplicates, are classified independently.
    N-grams of long texts are counted in 2 MiB chunks, which does not affect the result. Empty input returns no rows.
    """
    if model is None:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )
    temp_cols = TempColumns(docs)
    predictions_df = temp_cols.add(
        docs,
        verdict=apply_text_kernel(model, "STRUCT<language: STRING, score: DOUBLE>"),
    )
    has_letter = F.col("text").rlike(_LETTER)
    return temp_cols.finish(
        predictions_df,
        lang_pred=F.when(has_letter, temp_cols["verdict"]["language"]).otherwise(
            UNDETERMINED
        ),
        lang_score=F.when(has_letter, temp_cols["verdict"]["score"]).otherwise(0.0),
    )
