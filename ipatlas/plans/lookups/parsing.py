"""Jobs that parse IP address and CIDR strings into numeric values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import (
    cidr_bounds,
    cidr_text,
    is_ipv4,
    long_to_ipv4,
    with_ip_num,
)
from ipatlas.functions.utc import utc_day
from ipatlas.operators import containment
from ipatlas.sources.tables import Tables

# Private address space (RFC 1918) and carrier-grade NAT shared address space (RFC 6598).
INTERNAL_NETWORKS = ("10.0.0.0/8", "100.64.0.0/10", "172.16.0.0/12", "192.168.0.0/16")

# SQL predicate for each kind of invalid input. Order matters: the first match determines the kind.
_PARSE_ERROR_CONDITIONS = {
    "missing": "coalesce(ip, '') = ''",
    "blank": r"ip RLIKE r'\A\s+\z'",
    "list": "contains(ip, ',')",
    "padded": r"ip RLIKE r'\A\s|\s\z'",
    "with_port": r"ip RLIKE r'\A[0-9.]+:[0-9]+\z'",
    "network": r"ip RLIKE r'\A[0-9.]+/[0-9]+\z'",
    "ipv6": r"ip RLIKE r'\A[0-9A-Fa-f]*:[0-9A-Fa-f]*:[0-9A-Fa-f:.]*\z'",
    "bad_numbers": r"ip RLIKE r'\A[0-9.]+\z'",
    "host_name": r"ip RLIKE r'\A[0-9A-Za-z.-]+\z'",
}


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's address into an integer and canonical dotted-decimal form; both are null if invalid."""
    requests = with_ip_num(Tables(spark, data_dir).requests.select("request_id", "ip"))
    return requests.withColumn("canonical_ip", long_to_ipv4("ip_num"))


def parse_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block's network into a prefix length, inclusive bounds and canonical CIDR; all null if invalid."""
    blocks = Tables(spark, data_dir).blocks.rows.withColumn(
        "bounds", cidr_bounds("network")
    )
    return blocks.selectExpr(
        "block_ord",
        "network",
        "bounds.prefix_len",
        "bounds.range_start",
        "bounds.range_end",
    ).withColumn("canonical_network", cidr_text("range_start", "prefix_len"))


def filter_in_networks(
    spark: SparkSession, data_dir: str, networks: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Return the requests that originate in the given networks, each with its matching ``network``."""
    return containment.filter_in_networks(
        Tables(spark, data_dir).requests.select("request_id", "ip"), networks
    )


def invalid_input_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid requests by UTC day and error ``kind``, to help fix the clients that send them.

    ``repairable`` counts the requests that would be valid after stripping whitespace, a port or extra addresses.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'"
        for kind, condition in _PARSE_ERROR_CONDITIONS.items()
    )
    first_address_sql = (
        r"regexp_extract(ip, r'\A\s*((?:::ffff:)?[0-9.]+)(?::[0-9]+)?\s*(?:,|\z)', 1)"
    )
    return (
        Tables(spark, data_dir)
        .requests.filter(~is_ipv4("coalesce(ip, '')"))
        .groupBy(
            utc_day("ts").alias("day"),
            F.expr(f"CASE {when_clauses} ELSE 'other' END AS kind"),
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.count_if(is_ipv4(first_address_sql)).alias("repairable"),
        )
    )
