"""Test the column functions against Python reference implementations, using generated and hand-picked inputs."""

from __future__ import annotations

import datetime as dt
import json
from ipaddress import IPv4Address

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ipatlas.functions import csv_fields, geo, ipv4, utc
from ipatlas.functions.answers import NAME_COLUMNS, answer_json, parse_answers
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import utc_timestamp, make_df, read_table

# Each example runs a Spark job, so batch many values per example and skip shrinking on failure.
batch_settings = settings(
    max_examples=6,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

octets = st.one_of(
    st.integers(0, 255).map(str),
    st.sampled_from(["256", "01", "00", "", "+1", " 1", "1\n", "１", "9" * 30]),
)
dotted_addresses = st.one_of(
    st.ip_addresses(v=4).map(str),
    st.lists(octets, min_size=3, max_size=5).map(".".join),
)
addresses = st.tuples(
    st.sampled_from(["", "", "::ffff:", "::FFFF:", "::"]), dotted_addresses
).map("".join)
prefix_suffixes = st.one_of(
    st.integers(-1, 34).map("/{}".format),
    st.sampled_from(["", "/", "/08", "/8/8", "/8\n", "/255.0.0.0"]),
)
csv_lines = st.lists(
    st.sampled_from(['"', '"', ",", ",", "a", " ", "null", "\\", "\r", "𠮷"]),
    max_size=12,
).map("".join)


def batches_of(strategy):
    return st.lists(strategy, min_size=150, max_size=150)


def apply(spark, texts, *columns):
    return collect_rows(
        make_df(spark, "text STRING", [(text,) for text in texts]).select(*columns)
    )


@batch_settings
@given(batches_of(addresses))
def test_ipv4_to_long_matches_reference(spark, texts):
    texts = [*texts, None, "0.0.0.0", "255.255.255.255", "128.0.0.0"]
    assert apply(spark, texts, ipv4.ipv4_to_long("text")) == [
        (plain.parse_address(text),) for text in texts
    ]


@batch_settings
@given(batches_of(st.tuples(addresses, prefix_suffixes).map("".join)))
def test_cidr_bounds_matches_reference(spark, texts):
    texts = [*texts, None, "255.255.255.255/0", "255.255.255.255"]
    for text, (bounds,) in zip(texts, apply(spark, texts, ipv4.cidr_bounds("text"))):
        network = plain.parse_network(text)
        assert bounds == (
            network
            and {
                "prefix_len": network.prefixlen,
                "range_start": int(network[0]),
                "range_end": int(network[-1]),
                "has_host_bits": str(network[0]) != text.partition("/")[0],
            }
        )


def test_ipv4_and_cidr_formatting_matches_reference(spark):
    numbers = [0, 255, 256, (1 << 31) - 1, 1 << 31, (1 << 32) - 1]
    formatted_df = make_df(spark, "n BIGINT", [(n,) for n in numbers]).select(
        ipv4.long_to_ipv4("n"), ipv4.cidr_text("n", 20)
    )
    assert collect_rows(formatted_df) == [
        (str(IPv4Address(n)), str(plain.parse_network(f"{IPv4Address(n)}/20")))
        for n in numbers
    ]


def test_cidr_literal_rejects_invalid_network():
    with pytest.raises(ValueError, match="not an IPv4 network"):
        ipv4.cidr_literal("10.0.0.0/8' OR '")


@batch_settings
@given(batches_of(csv_lines))
def test_parse_csv_line_matches_reference(spark, lines):
    lines = [*lines, '"' + 'long, ""text"" ' * 20_000]
    lines_df = make_df(spark, "n INT, line STRING", enumerate(lines))
    fields_df = lines_df.select("n", F.posexplode(csv_fields.parse_csv_line("line")))
    expected = [
        (n, pos, value)
        for n, line in enumerate(lines)
        for pos, value in enumerate(plain.parse_csv_fields(line))
    ]
    assert_same_rows(fields_df, expected)


@pytest.mark.parametrize("sql_type", ["int", "bigint", "double"])
def test_strict_cast_accepts_only_well_formed_numbers(spark, sql_type):
    texts = [
        None,
        "",
        "7",
        "+007",
        "-0",
        " 7",
        "7\n",
        "1.5",
        ".5",
        "5.",
        "1e3",
        "1d",
        "NaN",
        "0x10",
        "７",
    ]
    texts += ["2147483648", "9" * 20]
    expected = [(plain.parse_number(text, sql_type),) for text in texts]
    assert apply(spark, texts, csv_fields.strict_cast("text", sql_type)) == expected


def test_utc_functions_ignore_session_time_zone(spark):
    timestamps = [
        utc_timestamp("1969-12-31T23:59:59.999999"),
        utc_timestamp("1970-01-01T00:00"),
        utc_timestamp("2024-02-29T23:59:59"),
        utc_timestamp("2024-03-10T18:30"),
    ]
    hours_df = make_df(spark, "ts TIMESTAMP", [(ts,) for ts in timestamps]).withColumn(
        "hour", utc.epoch_hour("ts")
    )
    calendar_df = hours_df.select(
        utc.utc_day("ts"), utc.hour_start("hour"), utc.epoch_hour_weekday("hour")
    )
    assert collect_rows(calendar_df) == [
        (ts.date(), ts.replace(minute=0, second=0, microsecond=0), ts.isoweekday())
        for ts in timestamps
    ]


def test_distance_km_handles_antimeridian_and_poles(spark):
    pairs = [
        ((1.0, 179.9), (1.0, -179.9)),
        ((89.9, 0.0), (89.9, 180.0)),
        ((10.0, 20.0), (-10.0, -160.0)),
        ((5.0, 5.0), (5.0, 5.0)),
    ]
    points_df = make_df(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        [(*a, *b) for a, b in pairs] + [(None, 1.0, 1.0, 1.0)],
    )
    distances = [
        km
        for (km,) in collect_rows(points_df.select(geo.distance_km("a", "b", "c", "d")))
    ]
    assert distances[:3] == pytest.approx(
        [plain.distance_km(*pair) for pair in pairs[:3]], abs=1e-3
    )
    assert distances[3:] == [0.0, None]


def test_answers_round_trip_through_json(spark):
    answers = [("Köln 𠮷", None, "", 'a"b\\c/\n\t'), ("not found",) * 4]
    encoded_df = make_df(
        spark, ", ".join(f"{name} STRING" for name in NAME_COLUMNS), answers
    ).select(answer_json().alias("body"))
    expected_json = [
        json.dumps(
            dict(zip(NAME_COLUMNS, names)), ensure_ascii=False, separators=(",", ":")
        )
        for names in answers
    ]
    assert collect_rows(parse_answers(encoded_df)) == [
        (expected_json[0], "answer", *answers[0]),
        (expected_json[1], "not_found", *answers[1]),
    ]
