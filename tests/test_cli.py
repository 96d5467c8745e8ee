"""End-to-end CLI tests, from ZIP archives to geolocated output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ipatlas import Database, plans
from ipatlas.cli import main
from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.sources.tables import SCHEMAS
from tests.support.awkward import BLOCK_DAYS, PLACE_DAYS
from tests.support.tables import make_arrow_table, utc_timestamp, make_zip


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == plans.__all__


def test_refresh_load_locate_and_stream(spark, settings, tmp_path):
    members = {
        "x/Blocks-IPv4.csv": "network,geoname_id,latitude,longitude\n10.0.0.0/8,1,,\n",
        "x/Locations-de.csv": f"geoname_id,{','.join(NAME_COLUMNS)}\n1,Europa,Österreich,,Wien\n",
    }
    (tmp_path / "release.zip").write_bytes(make_zip(members))
    (tmp_path / "clients.csv").write_bytes(b"code,client\r\n007,10.1.2.3\r\n")
    (tmp_path / "inbox").mkdir()
    now = utc_timestamp("2024-01-02T10:00")
    pq.write_table(
        make_arrow_table(SCHEMAS["lookup_requests"], [(1, now, now, None, "10.0.0.1")]),
        tmp_path / "inbox/0.parquet",
    )

    refresh_command = (
        f"refresh --date 2024-01-02 --archives {tmp_path}/release.zip --root {tmp_path}"
    )
    assert main(refresh_command.split()) == 1
    with settings({"spark.ipatlas.jdbc.url": Database.embedded().url}):
        for command, exit_code in {
            refresh_command: 0,
            f"load places --year 2024 --month 1 --day 2 --source-dir {tmp_path}/raw": 0,
            f"load places --year 2024 --month 1 --day 3 --source-dir {tmp_path}/raw": 1,
            f"locate --input {tmp_path}/clients.csv --format csv --ip-column client --output {tmp_path}/out": 0,
            f"stream answers --input {tmp_path}/inbox --folder {tmp_path}/answers": 0,
        }.items():
            assert main(command.split()) == exit_code, command

    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().splitlines()[1:] == [
        "007,10.1.2.3,Europa,Österreich,,Wien,found"
    ]
    assert pq.read_table(tmp_path / "answers/answers")["city_name"].to_pylist() == [
        "Wien"
    ]


def test_publish_locate_withdraw_and_patch(spark, settings, awkward_dir, tmp_path):
    (tmp_path / "_a.csv").write_bytes(b"n,ip,code\r\n1,junk,007")
    day = max({*BLOCK_DAYS} & {*PLACE_DAYS})
    releases_option = f"--releases {tmp_path}/store"
    with settings({"spark.ipatlas.jdbc.url": Database.embedded().url}):
        for command, exit_code in {
            f"publish --date 1999-01-01 --data-dir {awkward_dir} {releases_option}": 1,
            f"publish --date {day} --data-dir {awkward_dir} {releases_option}": 0,
            f"locate-csv --input {tmp_path} --text-column code --output {tmp_path}/out {releases_option}": 0,
            f"withdraw --date {day} {releases_option}": 0,
            f"locate-csv --input {tmp_path} --output {tmp_path}/too-late {releases_option}": 1,
            f"patch places --date {day} --data-dir {awkward_dir}": 0,
            f"patch places --date 1999-01-01 --data-dir {awkward_dir}": 1,
        }.items():
            assert main(command.split()) == exit_code, command
    output_table = pq.read_table(tmp_path / "out").select(
        ["n", "code", "lookup_status"]
    )
    assert output_table.to_pylist() == [
        {"n": 1, "code": "007", "lookup_status": "invalid_ip"}
    ]
