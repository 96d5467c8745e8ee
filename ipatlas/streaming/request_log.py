"""Build a deduplicated log and windowed counts from a request stream with duplicate and late-arriving rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.functions.utc import utc_day
from ipatlas.operators.locate import Locator
from ipatlas.operators.snapshots import date_filter_sql, collect_distinct_dates
from ipatlas.session import run_in_parallel
from ipatlas.sources.daily import DailyLog
from ipatlas.sources.tables import SCHEMAS
from ipatlas.sources.versioned import AppendTable, UpsertTable, covering_runs
from ipatlas.storage import temporarily_persisted
from ipatlas.streaming.job import LocatingJob, StreamingJob
from ipatlas.streaming.live import LiveLocator

IS_LATE_SQL = "unix_micros(logged_at) - unix_micros(ts) > 3600L * 1000000"


class SeenRequestStore:
    """Deduplication state: the IDs of all requests seen so far, sorted by event-time minute."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ids = UpsertTable(
            spark,
            folder,
            "request_id BIGINT, minute BIGINT",
            ["request_id"],
            sort_by="minute",
        )

    @contextmanager
    def first_copies(
        self, batch_id: int, requests: DataFrame, observation: Observation | None = None
    ) -> Iterator[DataFrame]:
        """Yield the requests deduplicated within this batch and against earlier ones, and mark them as seen.

        Duplicates are identical rows, so only IDs near the batch's minutes are read, regardless of state size.
        Writing the new IDs populates ``observation`` with their count (``requests``) and distinct ``minutes``.
        """

        def observe_metrics(ids_df: DataFrame) -> DataFrame:
            metrics = F.expr("count(*) AS requests"), F.expr(
                "collect_set(minute) AS minutes"
            )
            return ids_df.observe(observation, *metrics) if observation else ids_df

        with temporarily_persisted(
            requests.selectExpr("*", "unix_seconds(ts) DIV 60 AS minute")
        ) as with_minute_df:
            (minutes,) = (
                with_minute_df.select("minute")
                .distinct()
                .agg(F.collect_set("minute"))
                .first()
            )
            seen_df = self._ids.read_added(
                batch_id, covering_runs("minute", minutes, slack=1)
            )
            # Deduplicate after the join, which already co-locates duplicates, so the batch is shuffled only once.
            with temporarily_persisted(
                with_minute_df.join(
                    seen_df.select("request_id"), "request_id", "left_anti"
                ).distinct()
            ) as unseen_df:
                self._ids.upsert(batch_id, unseen_df, observe_metrics)
                yield unseen_df


class RequestLog(StreamingJob):
    """Stores each request exactly once, dropping redeliveries, and flags those logged over an hour late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "request_id BIGINT, ts TIMESTAMP, visitor_id BIGINT, ip STRING, is_late BOOLEAN"
        self.table = DailyLog(spark, f"{folder}/log", schema)
        self._seen = SeenRequestStore(spark, f"{folder}/seen")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.selectExpr("* EXCEPT (logged_at)", f"{IS_LATE_SQL} AS is_late")
        with self._seen.first_copies(batch_id, requests) as unseen_df:
            self.table.write(batch_id, unseen_df.withColumn("day", utc_day("ts")))

    def result(self) -> DataFrame:
        return self.table.read().drop("day", "step")


class CountryWindows(LocatingJob):
    """Counts requests per country in one-hour windows that slide every 15 minutes.

    Rows logged over an hour after their event time are written to ``late`` and excluded from the counts.
    ``not found`` and null are each counted as a separate country.
    """

    def __init__(self, spark: SparkSession, folder: str, locator: LiveLocator):
        super().__init__(spark, folder, locator)
        self.late = AppendTable(spark, f"{folder}/late", SCHEMAS["lookup_requests"])
        schema = "window_start TIMESTAMP, window_end TIMESTAMP, country_name STRING, day DATE, requests BIGINT"
        key = ["window_start", "window_end", "country_name", "day"]
        self.table = UpsertTable(spark, f"{folder}/counts", schema, key, sort_by="day")

    def update(self, batch: DataFrame, batch_id: int, locator: Locator) -> None:
        with temporarily_persisted(
            self._counts(batch.filter(f"NOT ({IS_LATE_SQL})"), locator)
        ) as batch_counts:
            _, days = run_in_parallel(
                self.spark,
                lambda: self.late.write(batch_id, batch.filter(IS_LATE_SQL)),
                lambda: collect_distinct_dates(batch_counts, "day"),
            )
            stored_counts = self.table.read(
                before=batch_id, where=date_filter_sql("day", days)
            )
            total_counts = (
                batch_counts.selectExpr(*self.table.columns, "true AS changed")
                .union(stored_counts.selectExpr("*", "false"))
                .groupBy(*self.table.key)
                .agg(
                    F.expr("sum(requests) AS requests"),
                    F.expr("max(changed) AS changed"),
                )
            )
            self.table.upsert(batch_id, total_counts.filter("changed"))

    def result(self) -> DataFrame:
        return self.table.read().drop("day")

    def _counts(self, requests: DataFrame, locator: Locator) -> DataFrame:
        # Pre-aggregate into 15-minute buckets so that only the bucket counts are expanded into four sliding windows.
        return (
            locator.answer(with_ip_num(requests))
            .groupBy(
                "country_name",
                F.expr(
                    "timestamp_seconds(floor(unix_seconds(ts) / 900) * 900) AS quarter"
                ),
            )
            .count()
            .groupBy("country_name", F.window("quarter", "1 hour", "15 minutes"))
            .agg(F.expr("sum(count) AS requests"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "country_name",
                "requests",
            )
            .withColumn("day", utc_day("window_start"))
        )
