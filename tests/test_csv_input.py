"""Tests for external CSV input: line endings, hidden files, mixed schemas and type inference. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from ipatlas import MissingInput, Tables, locate_csv_folder
from ipatlas.functions.csv_fields import infer_type_index
from ipatlas.sources.csv_table import CsvTable
from tests.support import plain
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    count_records_read,
    collect_rows,
    list_working_data,
)
from tests.support.tables import make_df, write_tables

DAY = dt.date(2024, 1, 2)
LINES = ["name,share,geoname_id", '"Köln, ""Alt""",0.5,1', " a ,,null", "NULL,2,"]
RECORDS = [('Köln, "Alt"', 0.5, 1), (" a ", None, None), ("NULL", 2.0, None)]
EXPECTED_DTYPES = [("name", "string"), ("share", "double"), ("geoname_id", "int")]


@pytest.fixture
def day_folder(tmp_path) -> Path:
    folder = tmp_path / "ipv4/2024/01/02"
    folder.mkdir(parents=True)
    return folder


def write(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_mixed_schemas_across_input_splits_match_reference_reader(
    spark, tmp_path, settings
):
    rng, expected = random.Random(1), []
    fields = [
        "",
        "null",
        '"null"',
        '""',
        "NULL",
        " 7 ",
        "x\ry",
        '"a,""b"""',
        '"open',
        "😀",
        "\\",
        "#",
        "b",
    ]
    for index, header in enumerate(["a,b,c", "﻿c,a", '"b",d,a,b', "a,b,c"]):
        records = [
            ",".join(rng.choices(fields, k=rng.randrange(6))) for _ in range(300)
        ]
        lines = [header, *records, *[header] * index, "last"]
        write(
            tmp_path,
            {
                f"{index}.csv": "".join(
                    line + rng.choice(["\n", "\r\n"]) for line in lines
                )
            },
        )
        expected += [
            tuple(map(record.get, "abcd"))
            for _, record in plain.parse_csv_records(lines)
        ]
    write(tmp_path, {"empty.csv": "", "header.csv": "d,a"})
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "10",
        }
    ):
        df = CsvTable(spark, str(tmp_path)).rows()
        assert df.columns == list("abcd") and "Exchange hash" not in get_physical_plan(
            df
        )
        assert_same_rows(df, expected)


def test_widens_types_across_files_and_sanitizes_column_names(spark, tmp_path):
    files = {
        "a.csv": "id,size,code,none,Id,,a.b\n1,1,007,,x,1,2\n",
        "b.csv": "code,size,id\r\n8,1e3,3000000000\r\n",
    }
    df = CsvTable(spark, write(tmp_path, files)).rows(as_text=["code"])
    assert df.columns == ["id", "size", "code", "none", "Id_5", "_6", "a.b"]
    assert_same_rows(
        df,
        [
            (1, 1.0, "007", None, "x", 1, 2),
            (3_000_000_000, 1000.0, "8", None, None, None, None),
        ],
    )


def test_preserves_large_id_precision_and_rejects_unknown_text_column(spark, tmp_path):
    table = CsvTable(
        spark,
        write(
            tmp_path,
            {"a.csv": f"unsigned,signed\n{2**64 - 1},{2**63 - 1}\n1,{-(2**63)}\n"},
        ),
    )
    assert_same_rows(table.rows(), [(str(2**64 - 1), 2**63 - 1), ("1", -(2**63))])
    with pytest.raises(MissingInput, match="no file has a column 'singed'"):
        table.rows(as_text=["singed"])


def test_locate_csv_folder_requires_ip_column_in_every_file(
    spark, tmp_path, day_folder
):
    base_row = {"snapshot_date": DAY, "geoname_id": 1}
    snapshots = {
        "ip_blocks": [base_row | {"block_ord": 0, "network": "10.0.0.0/8"}],
        "geo_places": [base_row | {"loc_ord": 0, "city_name": "null"}],
    }
    locator = Tables(spark, write_tables(tmp_path / "tables", **snapshots)).locator()
    output_dir = tmp_path / "out"
    with pytest.raises(MissingInput, match="no files"):
        locate_csv_folder(spark, str(day_folder), "client", str(output_dir), locator)

    files = {
        "a.csv": "n,client\r\n1,10.0.0.1\r\n1,10.0.0.1",
        "_b.csv": "client,n\n1.5,null\n",
        "c.txt": "n\n9\n",
    }
    paths_before = list_working_data(spark)
    located_df = locate_csv_folder(
        spark, write(day_folder, files), "client", str(output_dir), locator
    )
    expected = [(1, "10.0.0.1", "null", "found")] * 2 + [
        (None, "1.5", "not found", "invalid_ip")
    ]
    assert_same_rows(
        located_df.select("n", "client", "city_name", "lookup_status"), expected
    )
    assert (
        len(collect_rows(spark.read.parquet(str(output_dir)))) == 3
        and list_working_data(spark) == paths_before
    )

    with pytest.raises(MissingInput, match=r"02/_d\.csv has no column 'client'"):
        locate_csv_folder(
            spark,
            write(day_folder, {"_d.csv": "n\n1\n"}),
            "client",
            f"{tmp_path}/again",
            locator,
        )
    assert not (tmp_path / "again").exists()


def test_infers_types_and_detects_repeated_headers_in_one_scan(spark, day_folder):
    lines = ["n,code", *(f"{number},x" for number in range(999))]
    table = CsvTable(spark, write(day_folder, {"a.csv": "\n".join(lines)}))
    assert count_records_read(spark, table.rows) == len(lines)


@pytest.mark.parametrize(
    ("files", "types", "records"),
    [
        (
            ["a,b\n1,2\n1,2\n\n,null\n", "b,a\n"],
            ["int", "int"],
            [(1, 2), (1, 2), (None, None)],
        ),
        (
            ["a,b\n1,2\na,b\n", "a,b\n3,4"],
            ["string", "string"],
            [("1", "2"), ("a", "b"), ("3", "4")],
        ),
        (
            ["0.5,7\n1,2\n0.5,7\r\n0.5,7", "0.5,7\n"],
            ["double", "int"],
            [(1.0, 2), (0.5, 7), (0.5, 7)],
        ),
        (["a,b\n", "b,a"], ["string", "string"], []),
    ],
    ids=["no-repeat", "repeat", "numeric-repeats", "headers-only"],
)
def test_header_affects_type_inference_only_when_repeated_as_record(
    spark, day_folder, files, types, records
):
    table = CsvTable(
        spark,
        write(day_folder, {f"{index}.csv": text for index, text in enumerate(files)}),
    )
    df = table.rows().toDF("first", "second")
    assert [sql_type for _, sql_type in df.dtypes] == types
    assert_same_rows(df, records)
    assert table.rows(as_text=table.columns).count() == len(records)


def test_integer_type_inference_avoids_overflowing_int_cast(spark):
    values_by_type = [
        [2**31 - 1, -(2**31), "+000000000000000000000007", "-0"],
        [2**31, -(2**31) - 1, 2**63 - 1, -(2**63)],
        [2**63, -(2**63) - 1, "1.0"],
        [" 1", ""],
    ]
    expected = [
        (None, None),
        *(
            (str(value), index)
            for index, values in enumerate(values_by_type)
            for value in values
        ),
    ]
    input_df = make_df(
        spark, "text STRING", [(text,) for text, _ in expected]
    ).repartition(1)
    inferred_df = input_df.select("text", infer_type_index("text").alias("type_index"))
    assert "as bigint)" in get_physical_plan(
        inferred_df
    ) and "as int)" not in get_physical_plan(inferred_df)
    assert_same_rows(inferred_df, expected)
