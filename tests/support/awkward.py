"""Small synthetic test tables with far more edge cases than real data."""

from __future__ import annotations

import datetime as dt
import json
import random
import zipfile
from ipaddress import IPv4Address
from pathlib import Path

from ipatlas.functions.answers import NAME_COLUMNS
from tests.support.tables import utc_timestamp, write_tables, make_zip

BLOCK_DAYS = [dt.date(2024, 1, day) for day in (2, 5, 6, 11)]
PLACE_DAYS = [dt.date(2024, 1, day) for day in (3, 6, 9, 11)]

# Blocks cluster around both ends of the address space, the sign bit, and /16 and /8 network boundaries.
_ANCHOR_ADDRESSES = [
    0,
    10 << 24,
    (10 << 24) + (1 << 16),
    1 << 31,
    (172 << 24) + (32 << 16),
    (1 << 32) - 1,
]
_GEONAME_IDS = [None, 0, -5, 999, *range(1, 13), *range(1, 13)]
_INVALID_NETWORKS = [
    None,
    "",
    "null",
    "10.0.0.0/33",
    "10.0.0.0/08",
    " 10.0.0.0/8",
    "10.0.0.0/8\n",
    "::ffff:10.0.0.0/8",
    "1/",
]
_INVALID_ADDRESSES = [
    *(
        None,
        "",
        " ",
        "10.0.0.1\n",
        "10.0.0.01",
        "10.0.0.256",
        "::FFFF:10.0.0.1",
        "１0.0.0.1",
        "10.0.0",
        "1.2.3.4/8",
    ),
    *("10.0.0.1:80", "10.0.0.1 , 10.0.0.2", "host.invalid"),
]
_COUNTRIES = [
    None,
    "Aland",
    "Aland",
    "aland",
    "Öland",
    'Zed, "Rep"',
    "𠮷",
    "ｚ",
    "not found",
]
_NAMES = [
    *(
        None,
        None,
        "",
        "null",
        "NULL",
        " pad",
        "pad ",
        "a\\b",
        'q""q',
        "Köln",
        "Ko\u0308ln",
    ),
    *("𠮷田", "tab\there", "two\nlines", "#x"),
]
_POINTS = [
    *((10.0 + step / 8, 179.7 + step / 10) for step in range(4)),
    *((10.1 + step / 8, -180.0 + step / 10) for step in range(4)),
    *((89.9, 90.0 * step) for step in range(-1, 3)),
    *((-0.1 * step, -0.1) for step in range(3)),
    (48.1, 11.5),
    (48.1, 11.5),
    (48.2, 11.6),
    (0.0, 0.0),
    (None, 5.0),
    (None, None),
    (91.0, 0.5),
    (float("nan"), 1.0),
    (1.0, float("inf")),
]

_BLOCKS_CSV = (
    "\ufeffgeoname_id,extra,network,longitude,latitude\r\n"
    "1,x,10.0.0.0/24,1.5,2.5\r\n\r\n"
    '"2","a,b","10.0.0.0/8",+1e1,-.5,surplus\r\n'
    "12x,,128.0.0.0/20,NaN,1d\r\n"
    ' 3,"open quote,0.0.0.0/9,1,1\r\n'
    '"null",null,"",,1e999\r\n'
    " \r\n,,,,\r\n#4\r\n"
    "geoname_id,extra,network,longitude,latitude\r\n"
    "007,,255.255.255.0/24, 1,1.\r\n"
    "9223372036854775808,,172.32.0.0/16,0,0"
)
_MORE_BLOCKS_CSV = "network,geoname_id,latitude,longitude,is_reviewed\n10.0.0.0/25,3,1,2,1\n10.1.0.0/16,4,3,4,2147483648\n\n"
_PLACES_CSV = (
    "geoname_id,continent_name,country_name,subdivision_1_name,city_name\n"
    '1,Europa,"Aland, ""Rep""","",null\n'
    '2,NULL, pad ,"a""""b",back\\\n'
    "2,Second,Second,Second,Second\n"
    "0,Zero,Zero,Zero,Zero\n"
    "7,Asien\n"
    '3,𠮷,"lone\rreturn",NA,"left, open\n'
).encode() + b"4,bad \xff\xfe byte,,,\n"
_ENGLISH_CSV = (
    "city_name,geoname_id,country_name,continent_name,subdivision_1_name\n"
    "One,1,A,Europe,S\nTwo,1,B,C,D\nNew,8,,E,\nX,x,,,\n"
)
_PLACES_HEADER = "city_name,subdivision_1_name,country_name,continent_name,geoname_id"

_JSON_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    " {\n} ",
    "[{}]",
    '"{}"',
    "{} trailing",
    "{},{}",
    '{},{"seal":"1"}] trailing',
    '{"city_name":"cut',
    '{"city_name":"a",}',
    "{'city_name':'a'}",
    '{"city_name":NaN}',
    '{"city_name":"raw\nbreak"}',
    '{"CITY_NAME":"a","seal":"1","nested":{"city_name":"b"}}',
    '{"city_name":4711,"country_name":true,"continent_name":[1,"a"],"subdivision_1_name":{"a":null}}',
    '{"city_name":" \\u00fc\\n\\"\\ud842\\udfb7 ","country_name":""}',
    '{"city_name":"not found","country_name":"not found","continent_name":"not found"}',
    json.dumps(dict.fromkeys(NAME_COLUMNS, "not found")),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        ip_blocks=_blocks(rng),
        geo_places=_places(rng),
        lookup_requests=_make_requests(rng),
        release_archives=_make_archives(),
        landed_lines=_make_landed_lines(),
        reply_bodies=enumerate(_JSON_BODIES),
    )


def _random_address_near_anchor(rng: random.Random) -> IPv4Address:
    offset = rng.choice([-1, 1]) * rng.getrandbits(rng.choice([2, 6, 9, 18]))
    return IPv4Address(
        min(max(rng.choice(_ANCHOR_ADDRESSES) + offset, 0), (1 << 32) - 1)
    )


def _make_block(rng: random.Random) -> dict:
    cidr_suffix = rng.choice(
        ["", "/32", "/31", "/30", "/29", "/28", "/27", "/26", "/25", "/24", "/23"] * 4
        + ["/17", "/16", "/15"]
    )
    latitude, longitude = rng.choice(_POINTS)
    return {
        "network": (
            rng.choice(_INVALID_NETWORKS)
            if rng.random() < 0.07
            else f"{_random_address_near_anchor(rng)}{cidr_suffix}"
        ),
        "geoname_id": rng.choice(_GEONAME_IDS),
        "registered_country_geoname_id": rng.choice(_GEONAME_IDS),
        "is_anonymous_proxy": rng.choice([0, 0, 1, None]),
        "postal_code": rng.choice(["01067", *_NAMES]),
        "latitude": latitude,
        "longitude": longitude,
        "accuracy_radius": rng.choice([None, 1, 500]),
    }


def _blocks(rng: random.Random) -> list[dict]:
    same_network_blocks = [
        _make_block(rng) | {"network": "10.0.0.64/26"} for _ in range(50)
    ]
    base_blocks = [_make_block(rng) for _ in range(110)] + same_network_blocks
    rows = []
    for day, supernet in zip(
        BLOCK_DAYS, ["10.0.0.0/7", "0.0.0.0/0", "10.0.0.0/8", "10.1.2.3/9"]
    ):
        snapshot = [
            _make_block(rng) if rng.random() < 0.1 else block for block in base_blocks
        ]
        snapshot = [
            (
                block | {"geoname_id": rng.choice(_GEONAME_IDS)}
                if rng.random() < 0.1
                else block
            )
            for block in snapshot
        ]
        snapshot = [
            block | {"latitude": 48.3} if rng.random() < 0.1 else block
            for block in snapshot
        ]
        snapshot.insert(
            rng.randrange(60, 110),
            _make_block(rng) | {"network": supernet, "geoname_id": 1},
        )
        first_ord = -300 + len(rows)
        rows += [
            block | {"block_ord": first_ord + index, "snapshot_date": day}
            for index, block in enumerate(snapshot)
        ]
    rng.shuffle(rows)
    return rows


def _places(rng: random.Random) -> list[dict]:
    def make_place(geoname_id: int | None) -> dict:
        return {
            "geoname_id": geoname_id,
            "continent_name": rng.choice(["Europa", "Europa", None, ""]),
            "country_name": rng.choice(_COUNTRIES),
            "subdivision_1_name": rng.choice(_NAMES),
            "city_name": rng.choice([None, None, None, *_NAMES]),
            "utc_offset_minutes": rng.choice([None, -570, 0, 345, 840]),
        }

    base_places = [
        make_place(geoname_id) for geoname_id in _GEONAME_IDS if geoname_id != 999
    ]
    rows = []
    for day in PLACE_DAYS:
        snapshot = [
            make_place(row["geoname_id"]) if rng.random() < 0.2 else row
            for row in base_places
            if rng.random() < 0.7
        ]
        for row in snapshot + snapshot[:3]:
            rows.append(row | {"loc_ord": len(rows), "snapshot_date": day})
    rng.shuffle(rows)
    return rows


def _make_requests(rng: random.Random) -> list[dict]:
    base_timestamps = [
        utc_timestamp(f"2024-01-{time}")
        for time in ("01T00:00", "03T18:56", "06T18:56", "09T23:30", "11T18:56")
    ]
    jitter_offsets = [
        dt.timedelta(0),
        dt.timedelta(microseconds=-1),
        dt.timedelta(microseconds=1),
    ]
    delays = [
        dt.timedelta(seconds=seconds)
        for seconds in (0, 3, 3600, 3600.000001, 2 * 86400)
    ]
    rows = []
    for request_id in range(1500):
        is_gateway = rng.random() < 0.33
        address = (
            "10.0.0.77"
            if is_gateway
            else rng.choice(["", "", "::ffff:"]) + str(_random_address_near_anchor(rng))
        )
        ts = (
            rng.choice(base_timestamps)
            + rng.randrange(-2, 6) * dt.timedelta(minutes=30)
            + rng.choice(jitter_offsets)
        )
        request = {
            "request_id": request_id - 10,
            "ts": ts + dt.timedelta(minutes=rng.choice([0, 0, 0, rng.randrange(9000)])),
            "visitor_id": (
                7 if rng.random() < 0.33 else rng.choice([None, *range(-3, 150)])
            ),
            "ip": rng.choice(_INVALID_ADDRESSES) if rng.random() < 0.08 else address,
        }
        rows += [
            request | {"logged_at": request["ts"] + rng.choice(delays)}
        ] * rng.choice([1] * 9 + [3])
    rows += [rows[5]] * 300
    rng.shuffle(rows)
    return rows


def _make_archives() -> list[tuple]:
    def make_release_files(
        blocks_csv: str, places_csv: str | bytes, **extra_files: str
    ) -> dict:
        return {
            "any/x-Blocks-IPv4.csv": blocks_csv,
            "any/x-Locations-de.csv": places_csv,
        } | extra_files

    full_zip = make_zip(
        make_release_files(_BLOCKS_CSV, _PLACES_CSV)
        | {"x-Locations-en.csv": _ENGLISH_CSV, "a.CSV": "x", "dir.csv/": ""}
    )
    uncompressed_zip = make_zip(
        make_release_files(_MORE_BLOCKS_CSV, _PLACES_HEADER, notes="intact"),
        zipfile.ZIP_STORED,
    )
    older_date = dt.date(2024, 1, 9)
    newer_date = dt.date(2024, 2, 1)
    newest_date = dt.date(2024, 2, 2)
    return [
        (30, older_date, full_zip),
        (31, older_date, make_zip(make_release_files("", "\n"))),
        (32, older_date, uncompressed_zip),
        (12, newer_date, full_zip),
        (
            3,
            newer_date,
            make_zip(
                make_release_files(_MORE_BLOCKS_CSV, f"{_PLACES_HEADER}\nEarly,,,,7\r")
            ),
        ),
        (100, newer_date, full_zip),
        (13, newer_date, uncompressed_zip.replace(b"intact", b"broken")),
        (
            14,
            newer_date,
            make_zip(
                make_release_files(_MORE_BLOCKS_CSV, _PLACES_CSV)
                | {"b/Blocks-IPv4.csv": _BLOCKS_CSV}
            ),
        ),
        (40, newest_date, full_zip[:-20]),
        (41, newest_date, b""),
        (42, newest_date, b""),
        (43, newest_date, make_zip({"only-Locations-de.csv": _PLACES_CSV})),
    ]


def _make_landed_lines() -> list[tuple]:
    files = {
        "raw/ipv4/2023/12/31/old.csv": "network,geoname_id,latitude,longitude,is_reviewed,gone\n1.0.0.0/8,1,1,1,,x",
        "raw/ipv4/2024/01/01/only header.csv": "network,geoname_id,latitude,longitude,postal_code",
        "raw/ipv4/2024/01/02/b+%20.csv": _BLOCKS_CSV.replace("\r\n", "\n"),
        "raw/ipv4/2024/01/02/b.csv": _MORE_BLOCKS_CSV,
        "raw/ipv4/2024/01/02/b![1].csv": "gone,network,geoname_id,latitude,longitude,network\n01,9.0.0.0/8,9,9,9,2nd",
        "raw/ipv4/2024/01/02/b.csv.tmp": "network\nleftover",
        "raw/ipv4/2024/01/03/late.csv.tmp": "network\nleftover",
        "raw/data/2024/01/02/p.csv": _PLACES_CSV.decode(errors="replace"),
        "elsewhere/ipv4/2024/01/02/c.csv": _MORE_BLOCKS_CSV,
    }
    return [
        (path, line_number, line)
        for path, text in files.items()
        for line_number, line in enumerate(text.split("\n"), 1)
    ]
