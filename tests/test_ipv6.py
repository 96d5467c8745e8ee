"""Test IPv6 lookups against Python's ipaddress module and a linear scan of the blocks."""

from __future__ import annotations

import random
import re
from ipaddress import IPv6Address, IPv6Network

from ipatlas import PLACES, geolocate_ipv6, plans
from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.ipv6 import expand_ipv6
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df, read_table

NOT_FOUND_ANSWER = ("not found",) * 4


def parse_ipv6_address(text: str | None) -> IPv6Address | None:
    try:
        return IPv6Address(text) if re.fullmatch("[0-9A-Fa-f:]+", text or "") else None
    except ValueError:
        return None


def parse_ipv6_network(text: str | None) -> IPv6Network | None:
    address, slash, prefix_len = (text or "").partition("/")
    if parse_ipv6_address(address) is None or (
        slash and not re.fullmatch("0|[1-9][0-9]{0,2}", prefix_len)
    ):
        return None
    return IPv6Network(text, strict=False) if int(prefix_len or 128) <= 128 else None


def lookup_ipv6_addresses(
    ips: list[str | None], blocks: list[dict], places: list[dict]
) -> dict[str | None, tuple]:
    networks = [
        (network, block)
        for block in blocks
        if (network := parse_ipv6_network(block["network"]))
    ]

    def lookup_address(address: IPv6Address | None) -> tuple:
        if address is None:
            return None, None, *NOT_FOUND_ANSWER, "invalid_ip"
        block = next((block for network, block in networks if address in network), None)
        ip_and_network = (
            ":".join(re.findall("....", f"{int(address):032x}")),
            block and block["network"],
        )
        if not block or not block["geoname_id"]:
            return (
                *ip_and_network,
                *NOT_FOUND_ANSWER,
                "no_geoname" if block else "no_block",
            )
        place = next(
            (place for place in places if place["geoname_id"] == block["geoname_id"]),
            None,
        )
        return (
            *ip_and_network,
            *((place or {}).get(name) for name in NAME_COLUMNS),
            "found" if place else "no_location",
        )

    return {ip: lookup_address(parse_ipv6_address(ip)) for ip in set(ips)}


def test_expand_ipv6_matches_reference(spark):
    rng = random.Random(1)
    parts = ["", "", "0", "1", "aB", "00f", "FFFF", "12345", "g", "1.2.3.4", " ", "１"]
    weights = [2, 2, 9, 9, 9, 9, 9] + [0.3] * 5
    ips = [
        ":".join(rng.choices(parts, weights, k=rng.randint(1, 10))) for _ in range(4000)
    ]
    ips += [
        None,
        "::",
        "::1\n",
        "[::1]",
        "::1%eth0",
        "1:2:3:4:5:6:7::",
        "1:2:3:4::5:6:7:8",
        ":::",
    ]
    parsed_df = make_df(spark, "ip STRING", [(ip,) for ip in ips]).select(
        "ip", expand_ipv6("ip")
    )
    expected = lookup_ipv6_addresses(ips, [], [])
    assert_same_rows(parsed_df, [(ip, expected[ip][0]) for ip in ips])
    assert sum(row[0] is not None for row in expected.values()) > 200


def test_lookup_uses_first_matching_block_regardless_of_prefix_length(
    spark, nothing_fits
):
    rng = random.Random(2)
    base_address = int(IPv6Address("2001:db8:ffff:8000::ff"))
    bit_flipped_ips = [
        str(IPv6Address(base_address ^ (1 << bit))) for bit in range(128)
    ]
    networks = [
        f"{rng.choice(bit_flipped_ips)}/{prefix_len}"
        for prefix_len in (128, 127, 125, 65, 64, 63, 33, 4, 3, 1) * 3
    ]
    networks = [
        "::/129",
        "::/01",
        "::/",
        None,
        "1.0.0.0/8",
        bit_flipped_ips[5].upper(),
        *networks,
    ]
    blocks = [
        {"block_ord": n, "network": network, "geoname_id": n % 5 or None}
        for n, network in enumerate(networks)
    ]
    places = [
        {"loc_ord": n, "geoname_id": n % 3 + 1, "city_name": f"city {n}"}
        for n in range(6)
    ]
    ips = [*bit_flipped_ips, bit_flipped_ips[0].upper(), None, "1.2.3.4"]
    located_df = geolocate_ipv6(
        make_df(
            spark, "network STRING, client STRING", [("replaced", ip) for ip in ips]
        ),
        make_df(spark, "block_ord BIGINT, network STRING, geoname_id BIGINT", blocks),
        make_df(
            spark,
            f"loc_ord BIGINT, geoname_id BIGINT, {', '.join(f'{name} STRING' for name in NAME_COLUMNS)}",
            places,
        ),
        ip_column="client",
    )
    expected = lookup_ipv6_addresses(ips, blocks, places)
    assert_same_rows(located_df, [(ip, *expected[ip]) for ip in ips])
    assert len({row[-1] for row in expected.values()}) == 5


def test_locate_ipv6_requests_uses_latest_release(spark, data_dir):
    *_, archives = plain.group_usable_archives_by_day(
        read_table(data_dir, "release_archives")
    ).values()
    blocks = plain.read_release_records(
        archives, "*Blocks-IPv6.csv", {"network": "string", "geoname_id": "bigint"}
    )
    requests = [
        row
        for row in read_table(data_dir, "lookup_requests")
        if parse_ipv6_address(row["ip"])
    ]
    places = plain.read_release_records(archives, PLACES.member, PLACES.columns)
    expected = lookup_ipv6_addresses([row["ip"] for row in requests], blocks, places)
    located_df = plans.locate_ipv6_requests(spark, data_dir)
    assert_same_rows(
        located_df, [(row["request_id"], *expected[row["ip"]]) for row in requests]
    )
