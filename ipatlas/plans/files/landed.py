"""Jobs that write and read the date-partitioned raw landing directories."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.csv_fields import INFERRED_TYPES, infer_type_index, strict_cast
from ipatlas.functions.paths import path_dataset, path_date, snapshot_path
from ipatlas.session import create_empty_df, run_in_parallel
from ipatlas.sources.csv_files import CsvFiles
from ipatlas.sources.datasets import BLOCKS, PLACES
from ipatlas.sources.landing import (
    FILE_FORMATS,
    land_snapshot,
    read_all_snapshots,
    read_snapshot,
)
from ipatlas.sources.tables import Tables
from ipatlas.storage import new_folder_path

# Name and type of every column that has appeared in any version of the blocks file schema.
RAW_BLOCK_COLUMNS = {
    "network": "string",
    "geoname_id": "bigint",
    "registered_country_geoname_id": "bigint",
    "is_anonymous_proxy": "int",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "accuracy_radius": "int",
    "is_reviewed": "int",
}

_PARTITION_COLUMNS = ["dataset", "snapshot_date"]


def land_block_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each blocks snapshot as CSV to its date partition, rerun the latest day, and read all partitions back."""
    blocks = Tables(spark, data_dir).blocks
    raw_dir = f"{output_dir or new_folder_path(spark, 'snapshots')}/raw"

    def land_day(day: dt.date) -> None:
        land_snapshot(blocks.on(day).drop("snapshot_date"), raw_dir, BLOCKS.name, day)

    landed = blocks.on()
    if blocks.dates:
        run_in_parallel(spark, *(partial(land_day, day) for day in blocks.dates))
        land_day(blocks.latest_date)
        landed = read_all_snapshots(
            spark, raw_dir, BLOCKS.name, schema=blocks.rows.drop("snapshot_date").schema
        )
    folder_col = snapshot_path(f"'{BLOCKS.name}'", "snapshot_date").alias("folder")
    return landed.select(
        "block_ord",
        folder_col,
        "snapshot_date",
        "network",
        "geoname_id",
        "postal_code",
        "latitude",
        "longitude",
    )


def read_snapshot_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current places to one date partition in every file format, and read them back once per format."""
    places = Tables(spark, data_dir).places
    raw_dir = f"{output_dir or new_folder_path(spark, 'formats')}/raw"
    result = create_empty_df(
        spark, f"file_format STRING, loc_ord BIGINT, {PLACES.schema}"
    )
    if not places.dates:
        return result
    day = places.latest_date
    snapshot = places.current.drop("snapshot_date")
    for file_format in FILE_FORMATS:
        land_snapshot(
            snapshot,
            raw_dir,
            PLACES.name,
            day,
            file_format,
            replace=file_format == FILE_FORMATS[0],
        )
        reloaded = read_snapshot(
            spark, raw_dir, PLACES.name, day, file_format, snapshot.schema
        )
        result = result.union(
            reloaded.selectExpr(f"'{file_format}'", "loc_ord", *PLACES.columns)
        )
    return result


def read_landed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed blocks snapshots into one typed table. Columns missing from a file are null for its rows."""
    files = _parse_landed_csv(
        Tables(spark, data_dir).landed_lines, f"raw/{BLOCKS.name}/"
    )
    typed_cols = (
        strict_cast(name, sql_type).alias(name)
        for name, sql_type in RAW_BLOCK_COLUMNS.items()
    )
    return files.records(list(RAW_BLOCK_COLUMNS), keep=["snapshot_date"]).select(
        "snapshot_date", *typed_cols
    )


def infer_landed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrowest type that fits all values, the null count and the schema drift per dataset, day and column.

    ``drift`` is ``new``, ``retyped`` or ``none`` relative to the dataset's previous landed day, and null on its first.
    """
    files = _parse_landed_csv(Tables(spark, data_dir).landed_lines, "raw/")
    key_cols = [*_PARTITION_COLUMNS, "column_name"]
    column_stats = (
        files.fields(keep=_PARTITION_COLUMNS)
        .groupBy(*key_cols)
        .agg(
            F.max(infer_type_index("value")).alias("type_index"),
            F.expr("count(value) AS filled"),
        )
    )
    record_counts = (
        files.record_lines()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.expr("count(*) AS records"))
    )
    headers = (
        files.headers()
        .selectExpr(*_PARTITION_COLUMNS, "explode_outer(names) AS column_name")
        .distinct()
    )

    type_literals = ", ".join(f"'{name}'" for name in INFERRED_TYPES)
    window = "OVER (PARTITION BY dataset, column_name ORDER BY snapshot_date)"
    return (
        headers.join(column_stats, key_cols, "left")
        .join(record_counts, _PARTITION_COLUMNS, "left")
        .selectExpr(
            *key_cols,
            f"coalesce(get(array({type_literals}), type_index), 'string') AS inferred_type",
            "coalesce(records, 0) - coalesce(filled, 0) AS null_values",
            "dense_rank() OVER (PARTITION BY dataset ORDER BY snapshot_date) AS day_number",
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(
            "* EXCEPT (day_number)",
            f"""CASE WHEN day_number = 1 THEN NULL
                     WHEN lag(day_number) {window} IS DISTINCT FROM day_number - 1 THEN 'new'
                     WHEN lag(inferred_type) {window} != inferred_type THEN 'retyped'
                     ELSE 'none' END AS drift""",
        )
    )


def _parse_landed_csv(lines: DataFrame, prefix: str) -> CsvFiles:
    """Parse the landed ``.csv`` files under ``prefix``, deriving ``dataset`` and ``snapshot_date`` from their paths."""
    partition_exprs = {
        "dataset": path_dataset("file_path"),
        "snapshot_date": path_date("file_path"),
    }
    is_landed = (
        F.expr(r"file_path RLIKE r'\Araw(/[^/]+){4}/[^/]*\.csv\z'")
        & partition_exprs["snapshot_date"].isNotNull()
    )
    return CsvFiles.from_lines(
        lines.filter(F.col("file_path").startswith(prefix)), is_landed, partition_exprs
    )
