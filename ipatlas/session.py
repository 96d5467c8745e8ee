"""SparkSession creation and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

_MAX_PARALLEL_JOBS = 8
# Parquet aggregate pushdown requires the DataSource V2 reader.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "ipatlas",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session for the CLI and tests. The library also works with any other classic (non-Connect) session."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the call site of every Column expression triples the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs share most of their generated code, but it exceeds the default codegen cache size of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_aggregate_pushdown(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config plus aggregate pushdown, so row counts come from Parquet footers."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run the jobs concurrently and return their results in submission order.

    Jobs inherit the caller's job group, scheduler pool and temporary storage. Exceptions are raised only after all
    jobs have finished.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
