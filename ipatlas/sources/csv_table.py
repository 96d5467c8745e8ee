"""Read third-party CSV files with varying headers and line endings as a single typed table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput
from ipatlas.functions.csv_fields import (
    INFERRED_TYPES,
    parse_csv_header,
    infer_type_index,
    strict_cast,
)
from ipatlas.operators.joins import LookupTable
from ipatlas.sources.csv_files import (
    field_positions,
    first_lines,
    parse_records,
    scan_lines,
)
from ipatlas.sources.input_files import InputFiles
from ipatlas.storage import checkpoint_with_stats


class CsvTable:
    """The CSV files at a glob or in a folder, each parsed by its own header in the ``csv_fields`` module's dialect.

    Lines may end in LF or CRLF, even within one file, and every non-empty line after the header is a record.
    ``columns`` lists the columns of the first file by path, followed by those found only in other files. Columns
    missing from a file are null in its records. Large files are split across tasks, and records are never shuffled
    or copied.
    """

    def __init__(self, spark: SparkSession, pattern: str):
        files = InputFiles.find(spark, pattern, "csv")
        self._lines = scan_lines(spark, files)
        headers = first_lines(self._lines, files).withColumn(
            "names", parse_csv_header("line")
        )
        self._headers = LookupTable.stored(
            headers, layouts="collect_set(names)", leading="min_by(names, file_path)"
        )
        self._layouts = [
            self._headers.stats["leading"],
            *sorted(self._headers.stats["layouts"]),
        ]
        if self._layouts == [None]:
            raise MissingInput(f"all files at {pattern} are empty")
        self.columns = list(
            dict.fromkeys(name for layout in self._layouts for name in layout)
        )

    def require_column(self, name: str) -> None:
        """Raise ``MissingInput``, naming an offending file, if any header lacks the column."""
        if not all(name in layout for layout in self._layouts):
            (file_path,) = (
                self._headers.rows.filter(~F.array_contains("names", name))
                .agg(F.min("file_path"))
                .first()
            )
            raise MissingInput(f"{file_path} has no column {name!r}")

    def rows(self, as_text: Collection[str] = ()) -> DataFrame:
        """Return the records, inferring the types of all columns not listed in ``as_text``.

        Each column gets the narrowest of ``int``, ``bigint``, ``double`` and ``string`` that fits its values in all
        files. Empty columns stay strings, as do columns with integers that overflow ``bigint``, to avoid rounding.
        Spark cannot write unnamed columns or names that differ only in case, so these are suffixed with their
        position. Raises ``MissingInput`` if a column in ``as_text`` is not present in any file.
        """
        if missing_columns := set(as_text) - set(self.columns):
            raise MissingInput(f"no file has a column {min(missing_columns)!r}")
        fields = [f"field_{index}" for index in range(len(self.columns))]
        fields_to_infer = [
            field for field, name in zip(fields, self.columns) if name not in as_text
        ]
        lines = self._lines_with_header()
        repeated_headers, types = _scan_headers_and_types(
            lines, fields, fields_to_infer
        )
        records = parse_records(
            _extract_record_lines(lines, repeated_headers), fields, keep=()
        )
        typed_df = records.select(
            *(strict_cast(field, types.get(field, "string")) for field in fields)
        )
        return typed_df.toDF(*_sanitize_column_names(self.columns))

    def _lines_with_header(self) -> DataFrame:
        """Return each non-empty ``line`` with its ``_file``, that file's ``header`` and the column ``positions``."""
        positions = field_positions(self.columns).alias("positions")
        headers = self._headers.with_rows(
            self._headers.rows.select("_file", F.col("line").alias("header"), positions)
        )
        return headers.attach(
            self._lines.select("_file", "line").filter("line != ''"),
            ["_file"],
            how="inner",
        )


def _scan_headers_and_types(
    lines: DataFrame, fields: Sequence[str], fields_to_infer: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return repeated header lines with their ``count``, and the types of ``fields_to_infer``, from a single scan.

    Lines equal to their file's header are grouped per file, and all other lines form one group. A header that occurs
    only once is not a record and is excluded from type inference. Fields without values get no inferred type.
    """
    parsed = parse_records(
        lines,
        fields,
        keep=["IF(line = header, struct(_file, line, positions), NULL) AS header"],
    )
    type_aggs = (
        F.max(infer_type_index(field, beyond_bigint="string")).alias(field)
        for field in fields_to_infer
    )
    groups = (
        parsed.groupBy("header")
        .agg(F.expr("count(*) AS count"), *type_aggs)
        .filter("header IS NULL OR count > 1")
    )
    groups, stats = checkpoint_with_stats(
        groups,
        groups="count(*)",
        **{field: f"max({field})" for field in fields_to_infer},
    )
    types = {
        field: INFERRED_TYPES[stats[field]]
        for field in fields_to_infer
        if stats[field] is not None
    }
    return (
        groups.filter("header IS NOT NULL").select(
            "header.line", "header.positions", "count"
        ),
        types,
    )


def _extract_record_lines(lines: DataFrame, repeated_headers: DataFrame) -> DataFrame:
    """Return each record's ``line`` and its column ``positions``.

    A line's position in its file is not stable across scans, so headers are filtered out by content. Records
    identical to the header, as in concatenated files, are then restored from their count.
    """
    restored = repeated_headers.selectExpr(
        "line", "positions", "explode(sequence(2, count))"
    ).drop("col")
    return lines.filter("line != header").select("line", "positions").union(restored)


def _sanitize_column_names(names: Iterable[str]) -> Sequence[str]:
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names, 1):
        while not name or name.lower() in unique_names:
            name += f"_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
