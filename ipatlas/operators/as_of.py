"""Point-in-time (as-of) geolocation of requests against historical snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.functions.utc import utc_day
from ipatlas.operators.locate import BlockIndex, Locator, PlaceIndex
from ipatlas.operators.snapshots import Snapshots
from ipatlas.session import run_in_parallel

# The time of day, in UTC, at which the daily refresh publishes a snapshot.
PUBLISH_TIME_OFFSET = dt.timedelta(hours=18, minutes=56)


def release_day(timestamp: str) -> Column:
    """Return the latest date whose snapshots, if any, had been published by ``timestamp``."""
    return utc_day(
        f"timestamp_seconds(unix_seconds({timestamp}) - {PUBLISH_TIME_OFFSET.seconds})"
    )


def prune_snapshots(
    requests: DataFrame, time_column: str, *tables: Snapshots
) -> list[Snapshots]:
    """Prune each table to the snapshots in effect at any time between the first and last request."""
    time_range = requests.selectExpr(
        f"min({time_column}) AS first", f"max({time_column}) AS last"
    )
    (first_date, last_date), *_ = run_in_parallel(
        requests.sparkSession,
        time_range.select(release_day("first"), release_day("last")).first,
        *(lambda table=table: table.dates for table in tables),
    )
    return [table.in_force_between(first_date, last_date) for table in tables]


def build_snapshot_locator(
    blocks: Snapshots, places: Snapshots, to_store: bool = False
) -> Locator:
    """Build a locator over all snapshots, for rows with ``blocks_date`` and ``places_date`` columns.

    Set ``to_store`` if the locator will be persisted, to avoid recomputation when it is written.
    """
    index_builders = (
        lambda: BlockIndex.build_dated(blocks, "blocks_date", to_store),
        lambda: build_dated_place_index(places, NAME_COLUMNS, to_store),
    )
    return Locator(*run_in_parallel(blocks.rows.sparkSession, *index_builders))


def answer_as_of(
    requests: DataFrame,
    time_column: str,
    blocks: Snapshots,
    places: Snapshots,
    locator: Locator | None = None,
) -> DataFrame:
    """Add ``blocks_date``, ``places_date`` and the lookup result for ``ip`` from those two snapshots.

    A snapshot stays in effect until the table's next one, even across missing days. Until both tables have a
    snapshot, the status is ``no_release`` and the name columns are null.
    """
    locator, blocks_date, places_date = run_in_parallel(
        requests.sparkSession,
        lambda: locator or build_snapshot_locator(blocks, places),
        lambda: blocks.in_force("_day"),
        lambda: places.in_force("_day"),
    )
    dated_df = with_ip_num(requests).withColumn("_day", release_day(time_column))
    dated_df = dated_df.withColumns(
        {"blocks_date": blocks_date, "places_date": places_date}
    )
    has_release = "blocks_date IS NOT NULL AND places_date IS NOT NULL"
    return locator.answer(dated_df.drop("_day")).withColumns(
        {name: F.expr(f"IF({has_release}, {name}, NULL)") for name in NAME_COLUMNS}
        | {"lookup_status": F.expr(f"IF({has_release}, lookup_status, 'no_release')")}
    )


def with_place_as_of(
    df: DataFrame, places: Snapshots, columns: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its place, by id, in the latest places snapshot on or before its ``snapshot_date``."""
    dated_df = df.withColumn("places_date", places.in_force("snapshot_date"))
    return build_dated_place_index(places, columns).attach(dated_df).drop("places_date")


def build_dated_place_index(
    places: Snapshots, columns: Sequence[str], to_store: bool = False
) -> PlaceIndex:
    """Build a place index over all snapshots, with ``places_date`` as an additional join key."""
    dated_df = places.rows.withColumnRenamed("snapshot_date", "places_date")
    return PlaceIndex.build(dated_df, columns, ["places_date"], to_store)
