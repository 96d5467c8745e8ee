"""Resolve overlapping CIDR blocks into disjoint address ranges, and operate on those ranges.

All work is partitioned by *zone*, one of the 65,536 /16 networks. A zone has only 65,536 addresses and fewer than
twice as many distinct networks, so window partitions stay bounded regardless of input size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import filter_valid_networks
from ipatlas.operators.ordering import first_per_key

ZONE_BITS = 16
NUM_ZONES = 1 << (32 - ZONE_BITS)
RANGE_SIZE_SQL = "range_end - range_start + 1"

_ZONE_PREFIX_LEN = 32 - ZONE_BITS
_ZONE_MASK = (1 << ZONE_BITS) - 1
_ZONE_SQL = f"shiftright(range_start, {ZONE_BITS})"


class MatchRule(Enum):
    """How to choose among blocks that contain an address. The value is a SQL precedence expression; lowest wins."""

    FIRST_IN_FILE = "block_ord"
    LONGEST_PREFIX = "-prefix_len"


def deduplicate_networks(
    blocks: DataFrame, columns: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid network and ``by`` group, with its bounds and first row's ``block_ord`` and ``columns``."""
    keys = [*by, "range_start", "range_end", "prefix_len"]
    return first_per_key(filter_valid_networks(blocks), keys, "block_ord", columns)


def find_enclosing_networks(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the small set of networks that may contain another block.

    A network qualifies if it is duplicated, is at least as large as a zone, or contains the start of the next network.
    The output columns are ``by``, ``range_start``, ``prefix_len`` and the lowest ``block_ord``.
    """
    next_start = f"lead(range_start) OVER (PARTITION BY {', '.join([*by, _ZONE_SQL])} ORDER BY range_start, prefix_len)"
    return (
        filter_valid_networks(blocks)
        .groupBy(*by, "range_start", "range_end", "prefix_len")
        .agg(F.expr("min(block_ord) AS block_ord"), F.expr("count(*) AS copies"))
        .selectExpr("*", f"{next_start} AS next_start")
        .filter(
            f"copies > 1 OR prefix_len <= {_ZONE_PREFIX_LEN} OR next_start <= range_end"
        )
        .select(*by, "range_start", "prefix_len", "block_ord")
    )


def resolve_block_ranges(
    blocks: DataFrame,
    columns: Sequence[str] = ("geoname_id",),
    by: Sequence[str] = (),
    rule: MatchRule = MatchRule.FIRST_IN_FILE,
) -> DataFrame:
    """Resolve blocks into disjoint ranges that map each covered address to the block selected by ``rule``.

    Returns ``by``, the inclusive ``range_start`` and ``range_end``, and the selected block's ``block_ord`` and
    ``columns``. No range crosses a zone boundary, and adjacent ranges may map to the same block; see
    :func:`merge_adjacent_ranges`.
    """
    return flatten_networks(
        deduplicate_networks(blocks, columns, by), columns, by, rule
    )


def flatten_networks(
    networks: DataFrame, columns: Sequence[str], by: Sequence[str], rule: MatchRule
) -> DataFrame:
    """Flatten the output of :func:`deduplicate_networks` into disjoint ranges, as in :func:`resolve_block_ranges`.

    A network with no overlaps keeps all its addresses. The rest are resolved with a sweep line over each zone.
    Networks with the same prefix length never overlap, so each position has at most one active candidate per length.
    Candidates are compared as structs, precedence first.
    """
    payload_sql = ", ".join(["block_ord", *columns])
    segments = networks.selectExpr(
        *by,
        "range_start",
        "range_end",
        "prefix_len AS layer",
        f"struct({rule.value} AS precedence, {payload_sql}) AS claim",
        f"explode(sequence({_ZONE_SQL}, shiftright(range_end, {ZONE_BITS}))) AS zone",
    )
    window = f"PARTITION BY {', '.join([*by, 'zone'])} ORDER BY range_start, layer"
    max_prev_end = f"coalesce(max(range_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)"
    next_start = f"coalesce(lead(range_start) OVER ({window}), {1 << 32})"
    flagged = segments.selectExpr(
        "*", f"{max_prev_end} >= range_start OR {next_start} <= range_end AS overlaps"
    )
    non_overlapping = flagged.filter("NOT overlaps").selectExpr(
        *by,
        f"greatest(range_start, shiftleft(zone, {ZONE_BITS})) AS range_start",
        f"least(range_end, shiftleft(zone, {ZONE_BITS}) + {_ZONE_MASK}) AS range_end",
        "inline(array(claim))",
    )
    # Networks of /16 or wider cover the whole zone, so only the highest-priority one needs to be a candidate.
    candidates = {"wide": f"min(IF(layer <= {_ZONE_PREFIX_LEN}, claim, NULL))"}
    candidates |= {
        f"length_{length}": _active_claim_sql(length)
        for length in range(_ZONE_PREFIX_LEN + 1, 33)
    }
    return (
        _sweep_ranges(flagged.filter("overlaps"), by, candidates)
        .selectExpr(
            *by,
            "range_start",
            "range_end",
            f"inline(array(least({', '.join(candidates)})))",
        )
        .union(non_overlapping)
        .filter("block_ord IS NOT NULL")
        .drop("precedence")
    )


def compare_block_ranges(old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Return disjoint ranges with the ``old_geoname_id`` and ``new_geoname_id`` of the blocks they resolve to.

    An id is null where that side has no block or no usable id. Ranges where both ids are null are dropped.
    """
    sides = [
        blocks.selectExpr(
            f"{side} AS side",
            "block_ord",
            "network",
            "nullif(geoname_id, 0) AS geoname_id",
        )
        for side, blocks in enumerate((old_blocks, new_blocks))
    ]
    segments = resolve_block_ranges(sides[0].union(sides[1]), by=["side"]).selectExpr(
        "range_start",
        "range_end",
        "side AS layer",
        "geoname_id AS claim",
        f"{_ZONE_SQL} AS zone",
    )
    ids = _sweep_ranges(
        segments,
        (),
        {
            "old_geoname_id": _active_claim_sql(0),
            "new_geoname_id": _active_claim_sql(1),
        },
    )
    return ids.filter("old_geoname_id IS NOT NULL OR new_geoname_id IS NOT NULL")


def diff_ranges(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ranges where ``claim`` differs between two sets of disjoint ranges.

    The output columns are ``by``, the range bounds, ``old`` and ``new``. A side's value is null where it has no range.
    Input ranges must not cross a zone boundary.
    """
    sides = [
        ranges.selectExpr(
            *by,
            "range_start",
            "range_end",
            f"{layer} AS layer",
            "claim",
            f"{_ZONE_SQL} AS zone",
        )
        for layer, ranges in enumerate((old, new))
    ]
    compared = _sweep_ranges(
        sides[0].union(sides[1]),
        by,
        {"old": _active_claim_sql(0), "new": _active_claim_sql(1)},
    )
    return compared.filter("old IS DISTINCT FROM new")


def sum_weights_in_ranges(
    ranges: DataFrame, addresses: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the ``weight`` of the distinct ``ip_num`` values within each ``by`` group's ranges.

    A range's weight is the difference between the prefix sums at its endpoints, so each address is processed once,
    however many ranges contain it. Input ranges must not cross a zone boundary.
    """
    endpoints_sql = (
        "stack(2, 2 * range_start, -1, 2 * range_end + 2, 1) AS (event, sign)"
    )
    points = addresses.selectExpr(
        f"shiftright(ip_num, {ZONE_BITS}) AS zone", "2 * ip_num + 1 AS event", "weight"
    )
    return (
        ranges.selectExpr(*by, f"{_ZONE_SQL} AS zone", endpoints_sql)
        .unionByName(points, allowMissingColumns=True)
        .selectExpr(
            *by, "sign", "sum(weight) OVER (PARTITION BY zone ORDER BY event) AS so_far"
        )
        .filter("sign IS NOT NULL")
        .groupBy(*by)
        .agg(F.expr("coalesce(sum(sign * so_far), 0) AS weight"))
    )


def merge_adjacent_ranges(ranges: DataFrame, values: Sequence[str] = ()) -> DataFrame:
    """Merge adjacent ranges with equal ``values`` into maximal ranges. Input ranges must not cross a zone boundary.

    Ranges are merged within each zone first. Only those on a zone boundary, at most two per zone, are then
    merged across zones.
    """
    on_boundary = (
        f"(range_start & {_ZONE_MASK}) = 0 OR (range_end & {_ZONE_MASK}) = {_ZONE_MASK}"
    )
    merged_by_zone = _merge_adjacent_in_scope(ranges, values, _ZONE_SQL)
    return _merge_adjacent_in_scope(
        merged_by_zone, values, f"IF({on_boundary}, -1, {_ZONE_SQL})"
    )


def find_uncovered_ranges(blocks: DataFrame) -> DataFrame:
    """Return the maximal address ranges not covered by any valid block."""
    # A lowest-priority catch-all block is selected exactly where no other block matches.
    catch_all = blocks.sparkSession.sql("SELECT 1 AS block_ord, '0.0.0.0/0' AS network")
    with_fallback = blocks.selectExpr("0 AS block_ord", "network").union(catch_all)
    return merge_adjacent_ranges(
        resolve_block_ranges(with_fallback, columns=()).filter("block_ord = 1")
    )


def ranges_to_networks(ranges: DataFrame) -> DataFrame:
    """Convert each range to the fewest CIDR networks that cover it exactly, as ``range_start`` and ``prefix_len``.

    For each network size, the networks inside a range are numbered ``low`` to ``high - 1``. All of them merge
    pairwise into wider networks, except the first if its number is odd and the last if its number is even.
    """
    passthrough_cols = [
        name for name in ranges.columns if name not in ("range_start", "range_end")
    ]
    return (
        ranges.selectExpr(
            "*", f"explode(sequence(0, length(bin({RANGE_SIZE_SQL})) - 1)) AS bits"
        )
        .selectExpr(
            "*",
            "-shiftright(-range_start, bits) AS low",
            "shiftright(range_end + 1, bits) AS high",
        )
        .filter("low < high")
        .selectExpr(
            *passthrough_cols,
            "bits",
            "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))) AS n",
        )
        .filter("n IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "shiftleft(n, bits) AS range_start",
            "32 - bits AS prefix_len",
        )
    )


def _active_claim_sql(layer: int) -> str:
    """Return SQL for the ``claim`` of the layer's latest event, which is null if that event ended a segment."""
    return f"max_by(claim, IF(layer = {layer}, event, NULL))"


def _sweep_ranges(
    segments: DataFrame, by: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Split each zone at every segment boundary, and compute running aggregates of the events up to each range.

    A segment is a range in a ``zone`` with a ``claim`` (its value) and a ``layer``. Segments in a layer are disjoint.
    An event is encoded as twice its position, plus one for a start, so starts sort after ends at the same position.
    """
    zone_start = f"shiftleft(zone, {ZONE_BITS})"
    start_event = f"2 * greatest(range_start, {zone_start}) + 1"
    end_event = f"2 * (least(range_end, {zone_start} + {_ZONE_MASK}) + 1)"
    # The window needs this shuffle anyway. Repartitioning first shuffles half as many rows, and much narrower ones.
    partitioned = segments.repartition(*by, "zone")
    events = partitioned.selectExpr(
        *by,
        "zone",
        "layer",
        f"stack(2, {start_event}, claim, {end_event}, NULL) AS (event, claim)",
    )
    window = f"PARTITION BY {', '.join([*by, 'zone'])} ORDER BY event"
    running_aggs = (
        f"{sql} OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name, sql in aggregates.items()
    )
    return events.selectExpr(
        *by,
        "event DIV 2 AS range_start",
        f"lead(event) OVER ({window}) DIV 2 - 1 AS range_end",
        *running_aggs,
    ).filter("range_end >= range_start")


def _merge_adjacent_in_scope(
    ranges: DataFrame, values: Sequence[str], scope_sql: str
) -> DataFrame:
    group_cols = [*values, "_scope"]
    # Gaps and islands: the cumulative gap size stays constant exactly as long as the ranges are adjacent.
    island_id = f"range_end - sum({RANGE_SIZE_SQL}) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY range_start)"
    return (
        ranges.selectExpr(*values, "range_start", "range_end", f"{scope_sql} AS _scope")
        .selectExpr("*", f"{island_id} AS _run")
        .groupBy(*group_cols, "_run")
        .agg(
            F.expr("min(range_start) AS range_start"),
            F.expr("max(range_end) AS range_end"),
        )
        .select("range_start", "range_end", *values)
    )
