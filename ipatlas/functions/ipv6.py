"""Expressions for normalizing IPv6 addresses and networks to fixed-width strings.

A valid address is eight groups of one to four hex digits, where a single ``::`` may replace one or more zero
groups. Dots, zone ids, brackets and whitespace are invalid. A valid network is such an address, optionally
followed by ``/`` and a prefix length from 0 to 128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GROUP = "[0-9A-Fa-f]{1,4}"
_OPTIONAL_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_PREFIX_LEN = "(?:12[0-8]|1[01][0-9]|[1-9]?[0-9])"


def expand_ipv6(ip: str) -> Column:
    """Expand an address to eight colon-separated groups of four lowercase hex digits, or null if it is invalid."""
    num_groups = f"regexp_count({ip}, '{_GROUP}')"
    is_uncompressed = rf"{ip} RLIKE r'\A{_GROUP}(?::{_GROUP}){{7}}\z'"
    is_compressed = rf"{ip} RLIKE r'\A{_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS}\z' AND {num_groups} < 8"
    expanded = (
        f"btrim(replace(lower({ip}), '::', ':' || repeat('0:', 8 - {num_groups})), ':')"
    )
    padded = f"array_join(transform(split({expanded}, ':'), digits -> lpad(digits, 4, '0')), ':')"
    return F.expr(f"IF({is_uncompressed} OR {is_compressed}, {padded}, NULL)")


def network_key(address: str, prefix_len: str) -> Column:
    """Build a join key that two expanded addresses share if and only if their first ``prefix_len`` bits match."""
    digits = f"replace({address}, ':')"
    num_nibbles = f"{prefix_len} DIV 4"
    leading_bits = f"shiftright(int(conv(substr({digits}, {num_nibbles} + 1, 1), 16, 10)), 4 - {prefix_len} % 4)"
    return F.expr(
        f"concat_ws('/', {prefix_len}, left({digits}, {num_nibbles}), {leading_bits})"
    )


def filter_valid_ipv6_networks(df: DataFrame, cidr: str = "network") -> DataFrame:
    """Keep the rows with a valid network and add its ``prefix_len`` and ``network_key``."""
    return (
        df.filter(rf"{cidr} RLIKE r'\A[^/]*(?:/{_PREFIX_LEN})?\z'")
        .withColumn(
            "prefix_len",
            F.expr(f"coalesce(try_cast(split_part({cidr}, '/', 2) AS INT), 128)"),
        )
        .withColumn("_address", expand_ipv6(f"split_part({cidr}, '/', 1)"))
        .filter("_address IS NOT NULL")
        .withColumn("network_key", network_key("_address", "prefix_len"))
        .drop("_address")
    )
