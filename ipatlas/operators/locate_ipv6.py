"""IPv6 geolocation.

The IPv6 address space is too large to bucket into cells. However, an address belongs to exactly one network per
prefix length, so each distinct address is looked up once for every prefix length present in the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.answers import fill_not_found, lookup_status
from ipatlas.functions.ipv6 import expand_ipv6, network_key, filter_valid_ipv6_networks
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.locate import ANSWER_COLUMNS, PlaceIndex
from ipatlas.operators.ordering import first_per_key

_OUTPUT_COLUMNS = ("full_address", "network", *ANSWER_COLUMNS)
_BLOCK_COLUMNS = ("network", "geoname_id")


def geolocate_ipv6(
    df: DataFrame, blocks: DataFrame, places: DataFrame, ip_column: str = "ip"
) -> DataFrame:
    """Add ``full_address``, the matching ``network``, the four name columns and ``lookup_status`` to every row.

    Inputs and matching rules follow ``geolocate``, with addresses and networks as IPv6 strings; ``block_ord`` and
    ``loc_ord`` may be of any orderable type. Existing columns with the same names as the added ones are replaced.
    """
    if ip_column not in df.columns:
        raise ValueError(f"the table has no column {ip_column!r}")
    aliases = [f"_input_{i}" for i in range(len(df.columns))]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in _OUTPUT_COLUMNS
    }
    addresses_df = df.toDF(*aliases).withColumn(
        "full_address", expand_ipv6(aliases[df.columns.index(ip_column)])
    )

    block_matches_df = _match_blocks(
        addresses_df.select("full_address")
        .filter("full_address IS NOT NULL")
        .distinct(),
        blocks,
    )
    address_lookup = LookupTable.stored(
        PlaceIndex.build(places).attach(block_matches_df)
    )
    matched_df = address_lookup.attach(addresses_df, ["full_address"]).withColumn(
        "lookup_status", lookup_status("full_address")
    )
    return (
        fill_not_found(matched_df)
        .select(*passthrough, *_OUTPUT_COLUMNS)
        .toDF(*passthrough.values(), *_OUTPUT_COLUMNS)
    )


def _match_blocks(addresses_df: DataFrame, blocks: DataFrame) -> DataFrame:
    valid_df = filter_valid_ipv6_networks(blocks.select("block_ord", *_BLOCK_COLUMNS))
    deduplicated_df = first_per_key(
        valid_df, ["network_key", "prefix_len"], "block_ord", _BLOCK_COLUMNS
    )
    networks = LookupTable.stored(deduplicated_df, lengths="collect_set(prefix_len)")
    probes_df = addresses_df.withColumn(
        "length", F.explode(F.lit(sorted(networks.stats["lengths"]) or [128]))
    )
    keyed_df = probes_df.select(
        "full_address", network_key("full_address", "length").alias("network_key")
    )
    return first_per_key(
        networks.attach(keyed_df, ["network_key"], how="inner"),
        ["full_address"],
        "block_ord",
        _BLOCK_COLUMNS,
    )
