"""Reconcile the served tables with the landed files they were loaded from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.paths import path_date
from ipatlas.operators.ordering import add_row_numbers, rank_in_slices
from ipatlas.operators.snapshots import collect_distinct_dates
from ipatlas.session import run_in_parallel
from ipatlas.sources.csv_files import CsvFiles
from ipatlas.sources.datasets import BLOCKS, DATASETS, PLACES, Dataset
from ipatlas.sources.landing import snapshot_folder
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint

# Business key used to match a source record to a served row when their other values differ.
_KEY_COLUMN_BY_DATASET = {BLOCKS: "network", PLACES: "geoname_id"}
_DUMP_TABLE_BY_DATASET = {BLOCKS: "served_blocks", PLACES: "served_places"}
_SLICE_BITS = 16


def reconcile_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the dump of each served table against its dataset's latest landed day; see ``reconcile``."""
    tables = Tables(spark, data_dir)

    def reconcile_latest_day(dataset: Dataset) -> DataFrame:
        lines = tables.landed_lines.filter(
            F.col("file_path").rlike(rf"\Araw/{dataset.name}(/[^/]+){{3}}/[^/]*\.csv\z")
        )
        days = collect_distinct_dates(
            lines.select("file_path")
            .distinct()
            .select(path_date("file_path").alias("day")),
            "day",
        )
        return reconcile(
            max(days, default=dt.date.min),
            tables.landed_lines,
            {dataset: tables.read(_DUMP_TABLE_BY_DATASET[dataset])},
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(reconcile_latest_day, dataset) for dataset in DATASETS)
        ),
    )


def reconcile(
    day: dt.date, landed_lines: DataFrame, served: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return one row per ``difference`` between the day's landed records and the served rows in ``served_ord`` order.

    Records and rows are first matched on all loaded columns, pairing duplicates by occurrence (nth with nth). A pair
    is ``out_of_order`` if it is served before the pair that precedes it in the files. The remainder are matched the
    same way on network or geoname ID and reported as ``changed``, with their ``changed_columns``. Unmatched records
    are ``missing`` and unmatched rows are ``extra``. Comparisons are null-safe, and a correct load returns no rows.
    """
    jobs = (
        partial(_diff_dataset, day, landed_lines, served_rows, dataset)
        for dataset, served_rows in served.items()
    )
    return reduce(DataFrame.union, run_in_parallel(landed_lines.sparkSession, *jobs))


def _diff_dataset(
    day: dt.date, landed_lines: DataFrame, served: DataFrame, dataset: Dataset
) -> DataFrame:
    snapshot_dir = f"{snapshot_folder('raw', dataset.name, day)}/"
    struct_sql = f"struct({', '.join(dataset.columns)})"
    lines = landed_lines.filter(F.col("file_path").startswith(snapshot_dir))
    csv_files = CsvFiles.from_lines(
        lines, F.col("file_path").rlike(rf"\A{snapshot_dir}[^/]*\.csv\z"), {}
    )
    cleaned = dataset.clean(
        csv_files.records(list(dataset.columns)), keep=["file_path", "position"]
    )
    source_records = cleaned.selectExpr(
        "file_path", "position AS line_no", f"{struct_sql} AS record"
    )
    source_records = add_row_numbers(
        source_records, ["file_path", "line_no"], "record_ord"
    )
    served_rows = served.selectExpr("served_ord", f"{struct_sql} AS row")

    joined = checkpoint(
        _join_by_occurrence(source_records, served_rows, list(dataset.columns))
    )
    source_records = joined.filter("row IS NULL").select(*source_records.columns)
    served_rows = joined.filter("record IS NULL").select(*served_rows.columns)
    changed_column_exprs = (
        f"IF(record.{name} <=> row.{name}, NULL, '{name}')"
        for name in sorted(dataset.columns)
    )
    mismatches = _join_by_occurrence(
        source_records, served_rows, [_KEY_COLUMN_BY_DATASET[dataset]]
    ).selectExpr(
        "CASE WHEN row IS NULL THEN 'missing' WHEN record IS NULL THEN 'extra' ELSE 'changed' END AS difference",
        "file_path",
        "line_no",
        "served_ord",
        f"IF(row IS NULL OR record IS NULL, NULL, concat_ws(',', {', '.join(changed_column_exprs)})) AS changed_columns",
    )
    out_of_order = _find_out_of_order_rows(
        joined.filter("row IS NOT NULL AND record IS NOT NULL")
    )
    return mismatches.union(out_of_order).select(
        F.lit(dataset.table).alias("served_table"), "*"
    )


def _join_by_occurrence(
    source_records: DataFrame, served_rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Full outer join on the key columns, pairing each key's nth record with its nth row. Tolerates skewed keys."""

    def rank_within_key(
        df: DataFrame, struct_column: str, order_column: str
    ) -> DataFrame:
        key_sql = ", ".join(f"{struct_column}.{name}" for name in key_columns)
        keyed = df.selectExpr(
            "*",
            f"struct({key_sql}) AS key",
            f"shiftright({order_column}, {_SLICE_BITS}) AS slice",
        )
        return rank_in_slices(keyed, ["key"], "slice", order_column, "rank").drop(
            "slice"
        )

    joined = rank_within_key(source_records, "record", "record_ord").join(
        rank_within_key(served_rows, "row", "served_ord"), ["key", "rank"], "full"
    )
    return joined.drop("key", "rank")


def _find_out_of_order_rows(matched_pairs: DataFrame) -> DataFrame:
    numbered = add_row_numbers(
        matched_pairs.select("record_ord", "file_path", "line_no", "served_ord"),
        ["record_ord"],
        "pair",
    )
    previous_pairs = numbered.selectExpr(
        "pair + 1 AS pair", "served_ord AS served_before"
    )
    out_of_order = numbered.join(previous_pairs, "pair").filter(
        "served_ord < served_before"
    )
    return out_of_order.selectExpr(
        "'out_of_order'", "file_path", "line_no", "served_ord", "string(NULL)"
    )
