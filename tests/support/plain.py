"""Unoptimized pure-Python reference implementations used to verify the library's results."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from ipaddress import IPv4Address, IPv4Network

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.sources.datasets import DATASETS
from tests.support.tables import read_table


def parse_address(text: str | None) -> int | None:
    try:
        return int(IPv4Address(text.removeprefix("::ffff:")))
    except (AttributeError, ValueError):
        return None


def parse_network(text: str | None) -> IPv4Network | None:
    if text is None or not re.fullmatch(r"[^/]*(/(0|[1-9][0-9]?))?", text):
        return None
    try:
        return IPv4Network(text, strict=False)
    except ValueError:
        return None


def lookup_addresses(
    addresses: Iterable[str | None], blocks: list[dict], places: list[dict]
) -> dict[str | None, tuple]:
    """Map each address to its four place names and lookup status, using the first matching block and place."""
    networks = [
        (parse_network(block["network"]), block["geoname_id"]) for block in blocks
    ]
    ranges = [
        (int(network[0]), int(network[-1]), geoname_id)
        for network, geoname_id in networks
        if network
    ]

    def lookup(ip_num: int | None) -> tuple:
        not_found = ("not found",) * 4
        if ip_num is None:
            return *not_found, "invalid_ip"
        geoname_ids = [
            geoname_id for start, end, geoname_id in ranges if start <= ip_num <= end
        ]
        if not geoname_ids or not geoname_ids[0]:
            return *not_found, "no_geoname" if geoname_ids else "no_block"
        place = next(
            (place for place in places if place["geoname_id"] == geoname_ids[0]), None
        )
        return (
            (*(place[name] for name in NAME_COLUMNS), "found")
            if place
            else (None, None, None, None, "no_location")
        )

    return {address: lookup(parse_address(address)) for address in set(addresses)}


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    return 2 * 6371 * math.asin(min(math.dist(unit_vector(a), unit_vector(b)) / 2, 1))


def unit_vector(point: tuple[float, float]) -> tuple[float, float, float]:
    latitude, longitude = map(math.radians, point)
    return (
        math.cos(latitude) * math.cos(longitude),
        math.cos(latitude) * math.sin(longitude),
        math.sin(latitude),
    )


def parse_csv_fields(line: str) -> list[str | None]:
    fields = []
    text = ""
    is_quoted = False
    in_quotes = False
    index = 0
    while index <= len(line):
        char = line[index : index + 1]
        if char == "" or (char == "," and not in_quotes):
            fields.append(
                None if text == "null" or (text == "" and not is_quoted) else text
            )
            text, is_quoted = "", False
        elif char == '"' and in_quotes and line[index + 1 : index + 2] == '"':
            text, index = text + '"', index + 1
        elif char == '"' and (in_quotes or not (text or is_quoted)):
            is_quoted, in_quotes = True, not in_quotes
        else:
            text += char
        index += 1
    return fields


def parse_csv_header(lines: list[str]) -> list[str]:
    return (
        parse_csv_fields(lines[0].removeprefix("\ufeff")) if lines and lines[0] else []
    )


def parse_csv_records(lines: list[str]) -> Iterator[tuple[int, dict]]:
    """Yield each record's line number and fields keyed by column name. For duplicate names, use the first column."""
    header = parse_csv_header(lines)
    for line_no, line in enumerate(lines[1:], 2):
        if line:
            fields = parse_csv_fields(line) + [None] * len(header)
            yield line_no, dict(reversed(list(zip(header, fields))))


def parse_number(text: str | None, sql_type: str) -> str | int | float | None:
    if text is None or sql_type == "string":
        return text
    if sql_type == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
            else None
        )
    limit = 1 << (31 if sql_type == "int" else 63)
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def cast_record(record: Mapping, columns: Mapping[str, str]) -> dict:
    values = {
        name: parse_number(record.get(name), sql_type)
        for name, sql_type in columns.items()
    }
    return {
        name: None if value in (math.inf, -math.inf) else value
        for name, value in values.items()
    }


def read_zip_members(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return None


def split_member_lines(data: bytes) -> list[str]:
    lines = re.split(r"\r?\n", data.decode("utf-8", "replace"))
    return lines[:-1] if lines[-1] == "" else lines


def is_usable(content: bytes) -> bool:
    members = read_zip_members(content) or {}
    return all(
        sum(name.endswith(suffix) for name in members) == 1
        for suffix in ("Blocks-IPv4.csv", "Locations-de.csv")
    )


def group_usable_archives_by_day(archives: list[dict]) -> dict:
    archives_by_day = {}
    for archive in sorted(
        archives, key=lambda row: (row["release_date"], row["archive_id"])
    ):
        if is_usable(archive["content"]):
            archives_by_day.setdefault(archive["release_date"], []).append(archive)
    return archives_by_day


def read_release_records(
    archives: list[dict], pattern: str, columns: Mapping[str, str]
) -> list[dict]:
    """Read typed records from members matching the pattern's suffix, in file order, with archive ID and line number."""
    return [
        {"archive_id": archive["archive_id"], "line_no": line_no}
        | cast_record(record, columns)
        for archive in archives
        for name, data in read_zip_members(archive["content"]).items()
        if name.endswith(pattern.lstrip("*"))
        for line_no, record in parse_csv_records(split_member_lines(data))
    ]


def releases(data_dir: str) -> dict:
    """Map each day with a usable archive to its usable archive count and its records per dataset."""
    return {
        day: (
            len(archives),
            {d: read_release_records(archives, d.member, d.columns) for d in DATASETS},
        )
        for day, archives in group_usable_archives_by_day(
            read_table(data_dir, "release_archives")
        ).items()
    }


def load_csv_rows(
    files: Mapping[str, list[str]], columns: Mapping[str, str]
) -> list[tuple]:
    return [
        tuple(cast_record(record, columns).values())
        for lines in files.values()
        for _, record in parse_csv_records(lines)
    ]


def group_landed_files(
    lines: list[dict],
) -> dict[tuple[str, str], dict[str, list[str]]]:
    """Group the lines of each ``.csv`` file by dataset and ISO date, with files sorted by path."""
    files_by_partition = {}
    for row in sorted(lines, key=lambda row: (row["file_path"], row["line_no"])):
        if match := re.fullmatch(
            r"raw/(\w+)/(\d{4}/\d\d/\d\d)/[^/]*\.csv", row["file_path"]
        ):
            files = files_by_partition.setdefault(
                (match[1], match[2].replace("/", "-")), {}
            )
            files.setdefault(row["file_path"], []).append(row["line"])
    return files_by_partition
