"""Geolocate the IP addresses in CSV files produced by external tools."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ipatlas.operators.locate import Locator
from ipatlas.sources.csv_table import CsvTable
from ipatlas.sources.input_files import escaped
from ipatlas.sources.landing import read_files, write_files
from ipatlas.storage import temporary_storage


def locate_csv_folder(
    spark: SparkSession,
    input_dir: str,
    ip_column: str,
    output_dir: str,
    locator: Locator,
    output_format: str = "parquet",
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Geolocate every record in a directory's ``.csv`` files, write the result to a new directory, and read it back.

    Files may use Windows or Unix line endings, and have any column order and any name. Duplicate records are kept.
    ``ip_column`` and ``text_columns``, such as codes with leading zeros, are preserved verbatim as strings; the types
    of the other columns are inferred. The four place name columns and ``lookup_status`` are appended, replacing any
    input columns with the same names.

    Raises ``MissingInput`` before writing anything if there are no files, any file lacks ``ip_column``, or one of
    ``text_columns`` is missing from every file.
    """
    with temporary_storage(spark):
        table = CsvTable(spark, f"{escaped(str(input_dir))}/*.csv")
        table.require_column(ip_column)
        located = locator.locate(
            table.rows(as_text=[ip_column, *text_columns]), ip_column
        )
        write_files(located, output_dir, output_format)
    return read_files(spark, escaped(str(output_dir)), output_format, located.schema)
