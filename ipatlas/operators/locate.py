"""IPv4 geolocation: match each address to a block, then join the block's ``geoname_id`` to a place.

Blocks are first flattened into disjoint ranges. An address then matches at most one row, so a lookup
is a plain equi-join that needs no aggregation afterwards and no unique key on the addresses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.answers import (
    NAME_COLUMNS,
    fill_not_found,
    has_geoname,
    lookup_status,
)
from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.operators.joins import LookupTable, Sampler, TableSize, row_size_sql
from ipatlas.operators.ordering import first_per_key
from ipatlas.operators.ranges import (
    ZONE_BITS,
    NUM_ZONES,
    MatchRule,
    deduplicate_networks,
    flatten_networks,
    resolve_block_ranges,
)
from ipatlas.operators.snapshots import Snapshots, date_literal_sql
from ipatlas.session import run_in_parallel
from ipatlas.storage import checkpoint_with_stats

ANSWER_COLUMNS = (*NAME_COLUMNS, "lookup_status")

_BLOCKS_PER_CELL = 4
_KEY_BYTES = 32


@dataclass(frozen=True)
class BlockIndex:
    """An index from address to matching block, bucketed into *cells* of the address space for an equi-join.

    Each zone (a /16) is split into equal cells, roughly one per four blocks. Regardless of block width, the
    index size stays within a small multiple of the block count, and a cell never holds more than 513 ranges.
    """

    cell_sizes: LookupTable
    ranges: LookupTable
    by: tuple[str, ...]
    date_column: str | None = None

    @classmethod
    def build(
        cls,
        blocks: DataFrame,
        columns: Sequence[str] = ("geoname_id",),
        by: Sequence[str] = (),
        rule: MatchRule = MatchRule.FIRST_IN_FILE,
    ) -> BlockIndex:
        """Build an index of ``block_ord`` and ``columns`` for each ``by`` group. The blocks are parsed only once."""
        parsed_df = deduplicate_networks(blocks, columns, by)
        networks_df, stats = checkpoint_with_stats(
            parsed_df,
            networks="count(*)",
            widest=f"coalesce(max({row_size_sql(parsed_df.select(*by, 'block_ord', *columns))}), 0)",
            groups=f"size(collect_set(struct({', '.join(by)})))" if by else "min(1)",
        )
        num_zones = NUM_ZONES * (stats["groups"] or 0)
        max_row_bytes = stats["widest"] + _KEY_BYTES
        cell_sizes = LookupTable.bounded(
            _compute_cell_bits(networks_df, by),
            min(stats["networks"], num_zones) * max_row_bytes,
        )
        ranges_df = flatten_networks(networks_df, columns, by, rule)
        index_df = _explode_to_cells(ranges_df, cell_sizes, by, ["block_ord", *columns])
        # Each block adds at most two ranges and half a cell, and each zone adds one more row.
        max_rows = 3 * stats["networks"] + num_zones
        return cls(
            cell_sizes,
            LookupTable.bounded(index_df, max_rows * max_row_bytes),
            tuple(by),
        )

    @classmethod
    def build_dated(
        cls, blocks: Snapshots, date_column: str, materialize: bool = False
    ) -> BlockIndex:
        """Build a point-in-time index over all snapshots, for rows whose ``date_column`` holds a snapshot date.

        A range with the same ID in consecutive snapshots is stored once, with its first and last dates, so the index
        grows with the number of changes rather than snapshots. Set ``materialize`` if the index will be checkpointed:
        the cell sizes are then checkpointed first, which avoids recomputing them for the ranges.
        """
        range_keys = ["range_start", "range_end", "geoname_id"]
        dates_sql = ", ".join(map(date_literal_sql, [None, *blocks.dates]))
        # Gaps and islands: snapshot position minus row number is constant only within a run of consecutive snapshots.
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(range_keys)} ORDER BY snapshot_date)"
        merged_df = (
            resolve_block_ranges(blocks.rows, by=["snapshot_date"])
            .selectExpr(
                "*",
                f"array_position(array({dates_sql}), snapshot_date) - {row_number_sql} AS missed",
            )
            .groupBy(*range_keys, "missed")
            .agg(
                *map(
                    F.expr,
                    (
                        "min(block_ord) block_ord",
                        "min(snapshot_date) _since",
                        "max(snapshot_date) _until",
                    ),
                )
            )
        )
        spans_df, stats = checkpoint_with_stats(
            merged_df,
            spans="count(*)",
            widest=f"coalesce(max({row_size_sql(merged_df)}), 0)",
        )
        cell_sizes = LookupTable.bounded(
            _compute_cell_bits(spans_df, ()), NUM_ZONES * _KEY_BYTES
        )
        if materialize:
            cell_sizes = cell_sizes.kept()
        index_df = _explode_to_cells(
            spans_df, cell_sizes, (), ["block_ord", "geoname_id", "_since", "_until"]
        )
        # Each span adds at most half a cell boundary, and each boundary is crossed by at most one range per snapshot.
        max_rows = stats["spans"] * (2 + len(blocks.dates)) // 2
        return cls(
            cell_sizes,
            LookupTable.bounded(index_df, max_rows * (stats["widest"] + _KEY_BYTES)),
            (),
            date_column,
        )

    def stored(self) -> BlockIndex:
        """Return a checkpointed copy of the index for reuse across lookups."""
        cell_sizes, ranges = run_in_parallel(
            self.ranges.rows.sparkSession, self.cell_sizes.kept, self.ranges.kept
        )
        return replace(self, cell_sizes=cell_sizes, ranges=ranges)

    def enriched(self, add_columns: Callable[[DataFrame], DataFrame]) -> BlockIndex:
        """Return a copy with extra columns, computed once per range rather than once per address."""
        return replace(self, ranges=LookupTable.stored(add_columns(self.ranges.rows)))

    def attach(self, addresses_df: DataFrame, distinct: bool = False) -> DataFrame:
        """Left join each row's ``ip_num`` to its matching block. Unmatched rows get null block columns.

        Set ``distinct`` if the addresses are unique and non-null: a cell then has at most 65,536, so none is a hot key.
        """
        join_keys = [*self.by, "_cell"]
        condition = "_address >= _first AND _address <= _last"
        if self.date_column:
            condition += (
                f" AND {self.date_column} >= _since AND {self.date_column} <= _until"
            )
        matched_df = self.ranges.attach(
            addresses_df,
            join_keys,
            condition,
            add_keys=self._with_cell,
            may_be_skewed=not distinct,
            few_per_key=True,
        )
        return matched_df.drop(
            "_address", "_cell", "_first", "_last", "_since", "_until"
        )

    def sample(
        self, addresses_df: DataFrame, columns: Sequence[str], fraction: float
    ) -> DataFrame:
        """Sample the rows, ``count`` them by address and ``columns``, and add the matching block."""
        group_keys = dict.fromkeys(
            ["ip_num", *self.by, *filter(None, [self.date_column]), *columns]
        )
        return self.attach(
            addresses_df.sample(fraction, seed=0).groupBy(*group_keys).count(),
            distinct=True,
        )

    def _with_cell(self, addresses_df: DataFrame) -> DataFrame:
        # A non-nullable join key stops Spark from inferring null filters that would parse the address again.
        keyed_df = addresses_df.selectExpr("*", "coalesce(ip_num, -1) AS _address")
        keyed_df = _with_cell_bits(keyed_df, "_address", self.cell_sizes, self.by)
        return keyed_df.selectExpr(
            "* EXCEPT (_bits)", "shiftleft(shiftright(_address, _bits), _bits) AS _cell"
        )


@dataclass(frozen=True)
class PlaceIndex:
    """An index from each valid ``geoname_id`` to its first row in the places file."""

    places: LookupTable
    by: tuple[str, ...]

    @classmethod
    def build(
        cls,
        places: DataFrame,
        columns: Sequence[str] = NAME_COLUMNS,
        by: Sequence[str] = (),
        materialize: bool = False,
    ) -> PlaceIndex:
        """Build an index of ``loc_ord`` and ``columns`` for each ``by`` group.

        Set ``materialize`` to checkpoint the index immediately. This also measures its size, saving a separate scan.
        """
        if materialize:
            return cls(
                LookupTable.stored(deduplicate_places(places, columns, by)), tuple(by)
            )
        size = TableSize.of(places.select(*by, "geoname_id", "loc_ord", *columns))
        return cls(
            LookupTable.bounded(
                deduplicate_places(places, columns, by), size.total_bytes
            ),
            tuple(by),
        )

    def stored(self) -> PlaceIndex:
        """Return a checkpointed copy of the index for reuse across lookups."""
        return replace(self, places=self.places.kept())

    def attach(
        self, df: DataFrame, prefix: str = "", sample: Sampler | None = None
    ) -> DataFrame:
        """Left join each row's ``<prefix>geoname_id`` to its place, prepending ``prefix`` to the new column names.

        See :meth:`LookupTable.attach` for ``sample``.
        """
        places = self.places
        if prefix:
            prefixed_names = (
                name if name in self.by else prefix + name
                for name in places.rows.columns
            )
            places = places.with_rows(places.rows.toDF(*prefixed_names))
        return places.attach(
            df, [*self.by, f"{prefix}geoname_id"], sample=sample, few_per_key=True
        )


class Locator:
    """Geolocates addresses using a block index and a place index."""

    def __init__(self, blocks: BlockIndex, places: PlaceIndex | None = None):
        """``places`` may be omitted if the block index already includes the place columns."""
        self._blocks, self._places = blocks, places
        if places and not places.places.is_small and set(places.by) <= set(blocks.by):
            # Pre-join the places to the ranges so the addresses are shuffled once instead of twice.
            self._blocks = blocks.enriched(places.attach)
            self._places = None

    @classmethod
    def build(
        cls,
        blocks: DataFrame,
        places: DataFrame,
        place_columns: Sequence[str] = NAME_COLUMNS,
        may_broadcast: bool = True,
    ) -> Locator:
        """Build a locator from one snapshot of each table.

        The broadcast threshold applies per index, so pass ``may_broadcast=False`` when using many indexes at once.
        """
        jobs = (
            lambda: BlockIndex.build(blocks),
            lambda: PlaceIndex.build(places, place_columns),
        )
        block_index, place_index = run_in_parallel(blocks.sparkSession, *jobs)
        if may_broadcast:
            return cls(block_index, place_index)
        shuffled_places = replace(place_index, places=place_index.places.shuffled())
        enriched_index = replace(
            block_index, ranges=block_index.ranges.kept()
        ).enriched(shuffled_places.attach)
        return cls(replace(enriched_index, ranges=enriched_index.ranges.shuffled()))

    def stored(self) -> Locator:
        """Return a copy with checkpointed indexes for reuse across lookups."""
        indexes = [index for index in (self._blocks, self._places) if index]
        return Locator(
            *run_in_parallel(
                self._blocks.ranges.rows.sparkSession,
                *(index.stored for index in indexes),
            )
        )

    def match(self, addresses_df: DataFrame) -> DataFrame:
        """Add the matching block and place for each row's ``ip_num``, with nulls where there is no match."""
        matched_df = self._blocks.attach(addresses_df)
        if not self._places:
            return matched_df
        return self._places.attach(
            matched_df,
            sample=partial(self._blocks.sample, addresses_df, self._places.by),
        )

    def found(self, addresses_df: DataFrame) -> DataFrame:
        """Like :meth:`match`, but keep only rows that resolve to a place."""
        return self.match(addresses_df).filter("loc_ord IS NOT NULL")

    def found_in_country(self, addresses_df: DataFrame) -> DataFrame:
        """Like :meth:`match`, but keep only rows that resolve to a place with a country."""
        return self.match(addresses_df).filter("country_name IS NOT NULL")

    def answer(self, addresses_df: DataFrame) -> DataFrame:
        """Like :meth:`match`, but add ``lookup_status`` and apply the service's not-found values to the name columns."""
        return fill_not_found(
            self.match(addresses_df).withColumn("lookup_status", lookup_status())
        )

    def locate(self, df: DataFrame, ip_column: str = "ip") -> DataFrame:
        """Geolocate the address strings in ``ip_column``, appending the four name columns and ``lookup_status``.

        Each input row is returned exactly once. Existing columns with any of those five names are replaced.
        """
        if ip_column not in df.columns:
            raise ValueError(f"the table has no column {ip_column!r}")
        # Alias the input columns to avoid name collisions with the index columns.
        aliases = [f"_input_{i}" for i in range(len(df.columns))]
        passthrough = {
            alias: name
            for alias, name in zip(aliases, df.columns)
            if name.lower() not in ANSWER_COLUMNS
        }
        addresses_df = with_ip_num(
            df.toDF(*aliases), aliases[df.columns.index(ip_column)]
        )
        return (
            self.answer(addresses_df)
            .selectExpr(*passthrough, *ANSWER_COLUMNS)
            .toDF(*passthrough.values(), *ANSWER_COLUMNS)
        )


def geolocate(
    df: DataFrame, blocks: DataFrame, places: DataFrame, ip_column: str = "ip"
) -> DataFrame:
    """Add continent, country, subdivision, city and ``lookup_status`` to every row of ``df``.

    ``blocks`` requires ``block_ord``, ``network`` and ``geoname_id``; ``places`` requires ``loc_ord``, ``geoname_id``
    and the four name columns. An address matches the containing block with the lowest ``block_ord``, regardless of
    prefix length and even if its ID is invalid. That ID resolves to its place row with the lowest ``loc_ord``.
    """
    return Locator.build(blocks, places).locate(df, ip_column)


def deduplicate_places(
    places: DataFrame, columns: Sequence[str] = NAME_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``loc_ord`` and ``columns`` from the first row of each valid ``geoname_id`` in each ``by`` group."""
    return first_per_key(
        places.filter(has_geoname()), [*by, "geoname_id"], "loc_ord", columns
    )


def _compute_cell_bits(networks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the number of host bits per cell for zones that need more than one cell."""
    return (
        networks_df.groupBy(
            *by, F.expr(f"shiftright(range_start, {ZONE_BITS}) AS _zone")
        )
        .count()
        .filter(f"count > {_BLOCKS_PER_CELL}")
        .selectExpr(
            *by,
            "_zone",
            f"int(greatest({ZONE_BITS} - ceil(log2(count / {_BLOCKS_PER_CELL})), 0)) AS _bits",
        )
    )


def _explode_to_cells(
    ranges_df: DataFrame,
    cell_sizes: LookupTable,
    by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Explode each range into one row per cell it overlaps."""
    cells_sql = "sequence(shiftleft(shiftright(range_start, _bits), _bits), range_end, shiftleft(1L, _bits))"
    return _with_cell_bits(ranges_df, "range_start", cell_sizes, by).selectExpr(
        *by,
        "range_start AS _first",
        "range_end AS _last",
        *columns,
        f"explode({cells_sql}) AS _cell",
    )


def _with_cell_bits(
    df: DataFrame, address_column: str, cell_sizes: LookupTable, by: Sequence[str]
) -> DataFrame:
    zoned_df = df.selectExpr("*", f"shiftright({address_column}, {ZONE_BITS}) AS _zone")
    joined_df = cell_sizes.attach(zoned_df, [*by, "_zone"], few_per_key=True)
    return joined_df.selectExpr(
        "* EXCEPT (_zone, _bits)", f"coalesce(_bits, {ZONE_BITS}) AS _bits"
    )
