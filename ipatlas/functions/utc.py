"""UTC date and hour expressions, computed from epoch seconds to be independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def on_utc_days(timestamp: str, days: Sequence[dt.date]) -> Column:
    """Return whether a timestamp falls on one of the given UTC days. Range bounds enable Parquet predicate pushdown."""
    if not days:
        return F.lit(False)
    start, end = (
        f"TIMESTAMP '{day}T00:00:00Z'"
        for day in (min(days), max(days) + dt.timedelta(days=1))
    )
    return F.expr(f"{timestamp} >= {start} AND {timestamp} < {end}") & utc_day(
        timestamp
    ).isin(*days)


def epoch_hour(timestamp: str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC, a Thursday."""
    return F.expr(f"floor(unix_seconds({timestamp}) / 3600)")


def hour_start(hour: str) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return F.expr(f"timestamp_seconds({hour} * 3600)")


def epoch_hour_weekday(hour: str) -> Column:
    """Return the ISO weekday of an :func:`epoch_hour`, from 1 for Monday to 7 for Sunday."""
    return F.expr(f"int(pmod(floor({hour} / 24) + 3, 7)) + 1")
