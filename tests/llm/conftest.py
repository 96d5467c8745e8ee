from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_items,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (row[0], int(len(row[1] or "") > 300)) for row in make_edge_case_documents()
    ]
    labels += [(0, None), (3, 7), (-1, 1), labels[20], (labels[21][0], 0)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_documents(),
        make_edge_case_items(),
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(scope="session")
def small_corpus(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus) -> DataFrame:
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")
