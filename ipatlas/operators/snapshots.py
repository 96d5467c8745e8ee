"""Snapshot tables, which store one full copy of a file per ``snapshot_date``."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput


class Snapshots:
    """Selects snapshots with date literals, so that Spark can prune the files of all other dates."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def dates(self) -> list[dt.date]:
        """The available snapshot dates in ascending order."""
        return collect_distinct_dates(self.rows, "snapshot_date")

    @property
    def latest_date(self) -> dt.date:
        if not self.dates:
            raise MissingInput("the table holds no snapshot")
        return self.dates[-1]

    def on(self, *dates: dt.date) -> DataFrame:
        """Return the rows for the given snapshot dates."""
        return self.rows.filter(date_filter_sql("snapshot_date", dates))

    def limited_to(self, *dates: dt.date) -> Snapshots:
        """Return a view of this table restricted to the given snapshot dates."""
        subset = Snapshots(self.on(*dates))
        subset.dates = sorted(dates)
        return subset

    def in_force_between(
        self, start_date: dt.date | None, end_date: dt.date | None
    ) -> Snapshots:
        """Return the snapshots in effect on any day of the inclusive date range, or none if the range is empty."""
        if start_date is None or end_date is None:
            return self.limited_to()
        start_index = max(bisect_right(self.dates, start_date) - 1, 0)
        return self.limited_to(
            *self.dates[start_index : bisect_right(self.dates, end_date)]
        )

    @property
    def earliest(self) -> DataFrame:
        return self.on(*self.dates[:1])

    @property
    def current(self) -> DataFrame:
        return self.on(*self.dates[-1:])

    @property
    def previous(self) -> DataFrame:
        """The second-latest snapshot, or the latest if there is only one."""
        return self.on(*self.dates[-2:][:1])

    def in_force(self, date_col: str) -> Column:
        """Return the latest snapshot date on or before ``date_col``, or null if there is none."""
        return F.expr(
            _step_function_sql(date_col, [(date, date) for date in self.dates])
        )

    def following(self, date_col: str) -> Column:
        """Return the first snapshot date after ``date_col``, or null if there is none."""
        steps = zip([dt.date.min, *self.dates], [*self.dates, None])
        return F.expr(_step_function_sql(date_col, list(steps)))


class FooterCountSnapshots(Snapshots):
    """Discovers snapshot dates from Parquet footer row counts, for a session from ``with_aggregate_pushdown``.

    No rows are read if the table is partitioned by date, however long its history. Any other table is scanned.
    """

    @cached_property
    def dates(self) -> list[dt.date]:
        # Aggregate pushdown also returns a count for partitions whose files are empty.
        return collect_distinct_dates(
            self.rows.groupBy("snapshot_date").count().filter("count > 0"),
            "snapshot_date",
        )


def collect_distinct_dates(rows: DataFrame, column: str) -> list[dt.date]:
    """Collect a column's distinct non-null dates in ascending order. Dates have low cardinality, so this is safe."""
    return sorted(
        row[0] for row in rows.select(column).distinct().collect() if row[0] is not None
    )


def date_filter_sql(column: str, dates: Sequence[dt.date]) -> str:
    """Return a SQL predicate on the given dates that Spark can use for partition pruning and file skipping."""
    return (
        f"{column} IN ({', '.join(map(date_literal_sql, dates))})" if dates else "false"
    )


def date_literal_sql(date: dt.date | None) -> str:
    """Format a date as a SQL literal, or ``None`` as a typed null."""
    return f"DATE '{date.isoformat()}'" if date else "CAST(NULL AS DATE)"


def _step_function_sql(
    date_col: str, steps: Sequence[tuple[dt.date, dt.date | None]]
) -> str:
    """Return SQL that binary-searches for the value of the last ``(start, value)`` step with ``start <= date_col``."""
    if not steps:
        return date_literal_sql(None)
    middle = len(steps) // 2
    start, value = steps[middle]
    if middle == 0:
        return f"IF({date_col} >= {date_literal_sql(start)}, {date_literal_sql(value)}, NULL)"
    later_sql = _step_function_sql(date_col, steps[middle:])
    earlier_sql = _step_function_sql(date_col, steps[:middle])
    return f"IF({date_col} >= {date_literal_sql(start)}, {later_sql}, {earlier_sql})"
