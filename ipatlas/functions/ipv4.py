"""Expressions for validating IPv4 addresses and CIDR networks and converting them to and from integers.

A valid address is four decimal octets (0 to 255) without leading zeros, optionally prefixed with ``::ffff:``.
A valid network is four such octets, optionally followed by ``/`` and a prefix length from 0 to 32. Input is not
trimmed, and invalid input yields null rather than an error. Numeric addresses are ``bigint``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED = r"\.".join([_OCTET] * 4)
_ADDRESS = f"(?:::ffff:)?{_DOTTED}"
_NETWORK = f"{_DOTTED}(?:/(?:3[0-2]|[12]?[0-9]))?"


def is_ipv4(ip: str) -> Column:
    """Return whether the string is a valid IPv4 address, or null for null input."""
    return F.expr(_full_match_sql(ip, _ADDRESS))


def is_cidr(cidr: str) -> Column:
    """Return whether the string is a valid CIDR network, or null for null input."""
    return F.expr(_full_match_sql(cidr, _NETWORK))


def ipv4_to_long(ip: str) -> Column:
    """Convert an IPv4 address to its numeric value, or null if it is invalid."""
    return F.expr(f"IF({_full_match_sql(ip, _ADDRESS)}, {_ipv4_to_long_sql(ip)}, NULL)")


def long_to_ipv4(ip_num: str) -> Column:
    """Format a numeric address in dotted-decimal notation."""
    return F.expr(_long_to_ipv4_sql(ip_num))


def cidr_bounds(cidr: str) -> Column:
    """Parse a network into ``struct<prefix_len, range_start, range_end, has_host_bits>``, or null if it is invalid.

    Both bounds are inclusive. The prefix length defaults to 32, and any host bits in the address are cleared.
    """
    ip_num, prefix_len = _split_cidr_sql(cidr)
    fields = ", ".join(_cidr_bounds_sql(ip_num, prefix_len))
    return F.expr(f"IF({_full_match_sql(cidr, _NETWORK)}, struct({fields}), NULL)")


def network_start(ip_num: str, prefix_len: str | int) -> Column:
    """Return the numeric network address for the given address and prefix length."""
    return F.expr(_network_start_sql(ip_num, prefix_len))


def cidr_text(ip_num: str, prefix_len: str | int) -> Column:
    """Return the canonical CIDR notation, such as ``192.0.2.0/24``, for the given address and prefix length."""
    return F.expr(
        f"concat({_long_to_ipv4_sql(_network_start_sql(ip_num, prefix_len))}, '/', {prefix_len})"
    )


def cidr_literal(network: str) -> str:
    """Quote a network as a SQL literal for the functions above. Raise ``ValueError`` if it is invalid."""
    if not re.fullmatch(_NETWORK, network):
        raise ValueError(f"{network!r} is not an IPv4 network")
    return f"'{network}'"


def with_ip_num(df: DataFrame, ip: str = "ip") -> DataFrame:
    """Add ``ip_num``, which is null for invalid addresses."""
    return df.withColumn("ip_num", ipv4_to_long(ip))


def filter_valid_addresses(df: DataFrame, ip: str = "ip") -> DataFrame:
    """Keep the rows with a valid address and add ``ip_num``, validating each address only once."""
    return df.filter(is_ipv4(ip)).withColumn("ip_num", F.expr(_ipv4_to_long_sql(ip)))


def filter_valid_networks(df: DataFrame, cidr: str = "network") -> DataFrame:
    """Keep the rows with a valid network and add the fields of :func:`cidr_bounds` as columns."""
    ip_num, prefix_len = _split_cidr_sql(cidr)
    return (
        df.filter(is_cidr(cidr))
        .selectExpr("*", f"{ip_num} AS _written", f"{prefix_len} AS _length")
        .selectExpr(
            "* EXCEPT (_written, _length)", *_cidr_bounds_sql("_written", "_length")
        )
    )


def _full_match_sql(text: str, pattern: str) -> str:
    # Anchor with \z because "$" would also match before a trailing newline.
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _ipv4_to_long_sql(ip: str) -> str:
    octets = [
        f"substring_index(substring_index({ip}, '.', 1), ':', -1)",
        f"substring_index(substring_index({ip}, '.', 2), '.', -1)",
        f"substring_index(substring_index({ip}, '.', 3), '.', -1)",
        f"substring_index({ip}, '.', -1)",
    ]
    shifted = (
        f"shiftleft(try_cast({octet} AS BIGINT), {24 - 8 * i})"
        for i, octet in enumerate(octets)
    )
    return f"({' | '.join(shifted)})"


def _long_to_ipv4_sql(ip_num: str) -> str:
    octets = (f"string(shiftright({ip_num}, {bits}) & 255)" for bits in (24, 16, 8, 0))
    return "concat(" + ", '.', ".join(octets) + ")"


def _split_cidr_sql(cidr: str) -> tuple[str, str]:
    ip_num = _ipv4_to_long_sql(f"substring_index({cidr}, '/', 1)")
    prefix_len = f"IF(contains({cidr}, '/'), try_cast(substring_index({cidr}, '/', -1) AS TINYINT), 32)"
    return ip_num, prefix_len


def _network_start_sql(ip_num: str, prefix_len: str | int) -> str:
    return f"shiftleft(shiftright({ip_num}, 32 - ({prefix_len})), 32 - ({prefix_len}))"


def _cidr_bounds_sql(ip_num: str, prefix_len: str) -> list[str]:
    host_mask = f"(~shiftleft(-1L, 32 - {prefix_len}))"
    return [
        f"{prefix_len} AS prefix_len",
        f"{ip_num} & (~{host_mask}) AS range_start",
        f"{ip_num} | {host_mask} AS range_end",
        f"({ip_num} & {host_mask}) != 0 AS has_host_bits",
    ]
