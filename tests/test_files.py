"""Tests for reading archives, CSV files and date-partitioned folders against pure-Python reference implementations."""

from __future__ import annotations

import datetime as dt
import logging
from pathlib import Path

import pytest

from ipatlas import BLOCKS, PLACES, plans
from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.plans.files.landed import RAW_BLOCK_COLUMNS
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_table

DAY = dt.date(2024, 1, 2)


def test_read_archive_lines(spark, data_dir, caplog):
    expected = [
        (archive["archive_id"], name, line_no, line)
        for archive in read_table(data_dir, "release_archives")
        for name, data in (plain.read_zip_members(archive["content"]) or {}).items()
        if name.endswith(".csv")
        for line_no, line in enumerate(plain.split_member_lines(data), 1)
    ]
    with caplog.at_level(logging.WARNING):
        assert_same_rows(plans.read_archive_lines(spark, data_dir), expected)
    assert "unreadable archives" in caplog.text


def test_audit_archives(spark, data_dir):
    expected, seen = [], set()
    for archive_id, day, content in sorted(
        tuple(row.values()) for row in read_table(data_dir, "release_archives")
    ):
        members = plain.read_zip_members(content)
        if members is None:
            expected.append((archive_id, day, len(content), "unreadable", None, None))
            continue
        status = (
            "incomplete"
            if not plain.is_usable(content)
            else "repeat" if (day, content) in seen else "ok"
        )
        expected.append(
            (
                archive_id,
                day,
                len(content),
                status,
                len(members),
                sum(map(len, members.values())),
            )
        )
        seen.add((day, content))
    assert_same_rows(plans.audit_archives(spark, data_dir), expected)


def test_missing_german_names_fall_back_to_english(spark, data_dir):
    *_, latest_archives = plain.group_usable_archives_by_day(
        read_table(data_dir, "release_archives")
    ).values()
    german, english = (
        {
            row["geoname_id"]: row
            for row in reversed(
                plain.read_release_records(latest_archives, member, PLACES.columns)
            )
        }
        for member in ("Locations-de.csv", "Locations-en.csv")
    )
    expected = []
    for geoname_id in {*german, *english} - {None, 0}:
        name_pairs = [
            (
                german.get(geoname_id, {}).get(name),
                english.get(geoname_id, {}).get(name),
            )
            for name in NAME_COLUMNS
        ]
        num_fallbacks = sum(de is None and en is not None for de, en in name_pairs)
        expected.append(
            (
                geoname_id,
                *(en if de is None else de for de, en in name_pairs),
                num_fallbacks,
            )
        )
    assert_same_rows(plans.localize_place_names(spark, data_dir), expected)


def test_landed_history_resolves_columns_by_name(spark, data_dir):
    expected = [
        (
            dt.date.fromisoformat(day),
            *(
                plain.parse_number(record.get(name), sql_type)
                for name, sql_type in RAW_BLOCK_COLUMNS.items()
            ),
        )
        for (dataset, day), files in plain.group_landed_files(
            read_table(data_dir, "landed_lines")
        ).items()
        for lines in files.values()
        for _, record in plain.parse_csv_records(lines)
        if dataset == BLOCKS.name
    ]
    assert_same_rows(plans.read_landed_history(spark, data_dir), expected)


def test_infers_types_and_detects_schema_drift(spark, data_dir):
    expected, schemas_by_dataset = [], {}
    for (dataset, day), files in plain.group_landed_files(
        read_table(data_dir, "landed_lines")
    ).items():
        records = [
            record
            for lines in files.values()
            for _, record in plain.parse_csv_records(lines)
        ]
        previous_schema = schemas_by_dataset.get(dataset)
        schema = {}
        for name in {
            name for lines in files.values() for name in plain.parse_csv_header(lines)
        }:
            values = [
                record[name] for record in records if record.get(name) is not None
            ]
            compatible_types = (
                t
                for t in ("int", "bigint", "double")
                if values and None not in [plain.parse_number(v, t) for v in values]
            )
            schema[name] = next(compatible_types, "string")
            drift = previous_schema and (
                "new"
                if name not in previous_schema
                else "none" if previous_schema[name] == schema[name] else "retyped"
            )
            expected.append(
                (
                    dataset,
                    dt.date.fromisoformat(day),
                    name,
                    schema[name],
                    len(records) - len(values),
                    drift,
                )
            )
        schemas_by_dataset[dataset] = schema
    assert_same_rows(plans.infer_landed_types(spark, data_dir), expected)
