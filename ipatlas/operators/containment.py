"""CIDR containment filters and joins that consider every containing network, not just the longest prefix match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import cidr_bounds, cidr_literal, filter_valid_addresses
from ipatlas.operators.joins import LookupTable


def filter_in_networks(
    df: DataFrame, networks: Sequence[str], ip_column: str = "ip"
) -> DataFrame:
    """Filter to rows whose address is in any of a short list of networks, and add the first match as ``network``.

    For thousands of networks, or networks in a table, use ``BlockIndex`` or :func:`cidr_join`.
    """
    first_match = F.lit(None).cast("array<string>")
    for network in reversed(networks):
        bounds = cidr_bounds(cidr_literal(network))
        in_network = F.col("ip_num").between(bounds.range_start, bounds.range_end)
        first_match = F.when(in_network, F.lit([network])).otherwise(first_match)
    # explode also drops unmatched rows. A filter would be pushed down and re-parse the address for every bound.
    return (
        filter_valid_addresses(df, ip_column)
        .withColumn("network", F.explode(first_match))
        .drop("ip_num")
    )


def filter_in_own_network(
    df: DataFrame, network_column: str, ip_column: str = "ip"
) -> DataFrame:
    """Filter to rows whose address is in the row's own ``network_column``. Malformed values never match."""
    parsed_df = filter_valid_addresses(df, ip_column).withColumn(
        "_bounds", cidr_bounds(network_column)
    )
    return parsed_df.filter(
        "ip_num BETWEEN _bounds.range_start AND _bounds.range_end"
    ).drop("ip_num", "_bounds")


def cidr_join(
    df: DataFrame,
    networks: DataFrame,
    address: str = "ip_num",
    max_prefix_len: str = "32",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every network that contains its numeric address, with ``by`` as additional join keys.

    ``networks`` must have ``range_start`` and ``prefix_len``; the result includes all its columns except
    ``range_start``. An address has exactly one candidate network per prefix length, so this is an equi-join on at
    most 33 keys per row. ``max_prefix_len`` is a SQL expression over ``df`` that excludes longer prefixes.
    """
    keyed_networks = networks.selectExpr(
        "* EXCEPT (range_start)", "shiftleft(range_start, 6) | prefix_len AS _network"
    )
    lookup = LookupTable.stored(keyed_networks, lengths="collect_set(prefix_len)")
    prefix_lengths = ", ".join(map(str, sorted(lookup.stats["lengths"]) or [32]))
    range_start_sql = f"shiftleft(shiftright({address}, 32 - _length), 32 - _length)"
    probe_df = (
        df.selectExpr("*", f"explode(array({prefix_lengths})) AS _length")
        .filter(f"_length <= {max_prefix_len}")
        .selectExpr(
            "* EXCEPT (_length)",
            f"shiftleft({range_start_sql}, 6) | _length AS _network",
        )
    )
    return lookup.attach(probe_df, [*by, "_network"], how="inner").drop("_network")
