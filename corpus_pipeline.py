"""Pipeline from raw documents to training shards: identify languages, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve the input columns, and empty input produces
empty output. Each operator in ``ipatlas.llm`` documents how it handles nulls, ties, duplicate rows and very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas import llm
from ipatlas.llm.corpus import read_table, filter_documents
from ipatlas.llm.language_id import UNDETERMINED
from ipatlas.llm.queries import MIX_PARAMS, NUM_SHARDS
from ipatlas.storage import new_folder_path, temporary_storage, write_and_reload

MIN_LANGUAGE_SCORE = 0.65


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction. The model is trained on rows with a ``lang``.

    If no row is labeled, no model can be trained, and every document that contains a letter is kept.
    """
    model = llm.fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return filter_documents(
        docs, lambda texts: llm.identify_language(texts, model).filter(is_confident)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints within Hamming distance 3."""
    return llm.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Texts without words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_documents(
        docs,
        lambda texts: llm.mark_contamination(texts, benchmark).filter(
            "NOT contaminated"
        ),
    )


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target. A document appears at most twice and keeps its id."""
    return llm.mix_sources(docs, **MIX_PARAMS)


def assign_document_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, replacing existing columns with those names (case-insensitive).

    Copies of a document are assigned to the same shard but to different slots.
    """
    return llm.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", resample_by_source),
    ("sharding", assign_document_shards),
]


def run(spark: SparkSession, sf_dir: str, shards_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage to read.

    The final output is written with one directory per shard, sorted by slot, to ``shards_dir`` if provided. Stage
    outputs are retained for inspection. A stage's temporary tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        with temporary_storage(spark):
            docs = write_and_reload(
                stage(spark, docs, sf_dir), new_folder_path(spark, name)
            )
    with temporary_storage(spark):
        return llm.write_shards(
            last_stage(spark, docs, sf_dir),
            shards_dir or new_folder_path(spark, last_name),
        )
