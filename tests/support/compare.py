"""Helpers for order-independent row comparison and for inspecting Spark plans and metrics."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout, suppress

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ipatlas.storage import glob_paths, get_shared_folder

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timezone-aware UTC timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance. If both inputs are DataFrames or Arrow tables, column names must match too.
    """
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, pa.Table) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_rows_scanned(df: DataFrame) -> int:
    """Run the query and count the rows its file scans output after pruning and data skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def count_records_read(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and count the records its Spark jobs read from files, using stage metrics."""
    return sum(stage.inputRecords() for stage in _run_and_collect_stages(spark, action))


def count_records_shuffled(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and count the shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, action)
    )


def count_input_stages(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and count the stages that read from files or from data cached on the executors."""
    return sum(
        stage.inputRecords() > 0 for stage in _run_and_collect_stages(spark, action)
    )


def _run_and_collect_stages(
    spark: SparkSession, action: Callable[[], None]
) -> list[JavaObject]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session, the status store evicts skipped stages first, even recent ones.
        # Every stage that ran must still be present.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    num_completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert num_completed >= sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return stages


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [f"{value + 0.0:.5f}" for value in row if isinstance(value, float)],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)


def list_working_data(spark: SparkSession) -> set[str]:
    """Return the paths of the checkpoints and materialized tables in the shared folder."""
    table_paths = glob_paths(spark, f"{get_shared_folder(spark)}/ipatlas/*")
    return {
        *table_paths,
        *glob_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"),
    }
