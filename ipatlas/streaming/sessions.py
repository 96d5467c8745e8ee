"""Sessionization of a request stream by visitor."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.operators.locate import Locator
from ipatlas.sources.versioned import UpsertTable, covering_runs
from ipatlas.streaming.job import LocatingJob
from ipatlas.streaming.live import LiveLocator
from ipatlas.streaming.request_log import SeenRequestStore

_MICROS_PER_MINUTE = 60_000_000
_END_HOUR_SQL = f"end_micros DIV {60 * _MICROS_PER_MINUTE}"
# Above this batch size, filtering stored sessions by visitor costs more than processing the unaffected sessions.
_SMALL_REQUEST_COUNT = 500_000


class VisitorSessions(LocatingJob):
    """Groups each visitor's deduplicated requests into sessions, split on inactivity longer than ``gap_minutes``.

    Sessions are stored as soon as they start, and replaced when they are extended or merged by a late row. Each batch
    reads only the sessions near its request timestamps, skipping the time range between a late request and the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locator: LiveLocator,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, folder, locator)
        self._gap = gap_minutes * _MICROS_PER_MINUTE
        self._seen = SeenRequestStore(spark, f"{folder}/seen")
        schema = (
            "visitor_id BIGINT, start_micros BIGINT, end_micros BIGINT, requests BIGINT, "
            "first_found STRUCT<ts: TIMESTAMP, request_id: BIGINT, country_name: STRING>, country_names ARRAY<STRING>"
        )
        key_columns = ["visitor_id", "start_micros"]
        self.table = UpsertTable(
            spark, f"{folder}/sessions", schema, key_columns, sort_by=_END_HOUR_SQL
        )

    def update(self, batch: DataFrame, batch_id: int, locator: Locator) -> None:
        requests_df = with_ip_num(batch.filter("visitor_id IS NOT NULL")).select(
            "request_id", "visitor_id", "ts", "ip_num"
        )
        observation = Observation()
        with self._seen.first_copies(batch_id, requests_df, observation) as new_df:
            metrics = observation.get
            nearby_slots = self._slots_within_reach(metrics["minutes"])
            # A session's end time never decreases, so its latest version passes this filter if an older one does.
            time_filter = covering_runs(
                "start_micros",
                nearby_slots,
                until="end_micros",
                unit=self._gap,
                slack=1,
            )
            visitors_df = (
                new_df.select("visitor_id").distinct()
                if metrics["requests"] <= _SMALL_REQUEST_COUNT
                else None
            )
            stored_df = self.table.read(
                before=batch_id, where=time_filter, among=visitors_df
            )
            self.table.upsert(
                batch_id, self._changes(self._pieces(locator.match(new_df)), stored_df)
            )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "visitor_id",
            "timestamp_micros(start_micros) AS session_start",
            "timestamp_micros(end_micros) AS session_end",
            "requests",
            "first_found.country_name AS first_country",
            "size(country_names) AS countries",
        )

    def _slots_within_reach(self, minutes: Iterable[int]) -> Iterator[int]:
        """Yield the gap-sized time slots that contain the given minutes, plus the adjacent slots."""
        for minute in minutes:
            # Minutes are truncated towards the epoch, so a pre-1970 request may belong to the previous minute.
            earliest_minute = minute if minute > 0 else minute - 1
            first_slot, last_slot = (
                bound * _MICROS_PER_MINUTE // self._gap
                for bound in (earliest_minute, minute)
            )
            yield from range(first_slot - 1, last_slot + 2)

    def _pieces(self, matched_df: DataFrame) -> DataFrame:
        """Pre-aggregate requests to one row per visitor and gap-sized time slot. A slot never spans two sessions.

        This limits skew: even an automated scanner is reduced to a few dozen rows per day before the sort by visitor.
        """
        return (
            matched_df.selectExpr("*", "unix_micros(ts) AS micros")
            .groupBy(
                "visitor_id", F.expr(f"micros - pmod(micros, {self._gap}) AS slot")
            )
            .agg(
                F.expr("min(micros) AS start_micros"),
                F.expr("max(micros) AS end_micros"),
                F.expr("count(*) AS requests"),
                F.expr(
                    "min(IF(country_name IS NULL, NULL, struct(ts, request_id, country_name))) AS first_found"
                ),
                F.expr("collect_set(country_name) AS country_names"),
            )
            .drop("slot")
        )

    def _changes(
        self, partial_sessions_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Return upserts for sessions with new requests, and tombstones for superseded session start times."""
        window_spec = "PARTITION BY visitor_id ORDER BY start_micros, is_new"
        previous_end_sql = f"max(end_micros) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        starts_session_sql = (
            f"IF(start_micros - {previous_end_sql} <= {self._gap}, 0, 1) AS opens"
        )
        sessions_df = (
            partial_sessions_df.selectExpr("*", "true AS is_new")
            .unionByName(stored_df.selectExpr("*", "false AS is_new"))
            .selectExpr(
                "*",
                starts_session_sql,
                f"lead(start_micros) OVER ({window_spec}) AS next_start",
            )
            # Most stored sessions have no neighbor within the gap, so they do not need to be re-aggregated.
            .filter(f"is_new OR opens = 0 OR next_start - end_micros <= {self._gap}")
            .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS session")
            .groupBy("visitor_id", "session")
            .agg(
                F.expr("min(start_micros) AS first_start"),
                F.expr("max(end_micros) AS end_micros"),
                F.expr("sum(requests) AS requests"),
                F.expr("min(first_found) AS first_found"),
                F.expr(
                    "array_distinct(flatten(collect_set(country_names))) AS country_names"
                ),
                F.expr("collect_list(IF(is_new, NULL, start_micros)) AS stored_starts"),
                F.expr("max(is_new) AS changed"),
            )
        )
        return (
            sessions_df.filter("changed")
            .selectExpr(
                "*",
                "explode(array_union(array(first_start), stored_starts)) AS start_micros",
            )
            .selectExpr("*", "start_micros != first_start AS _deleted")
        )
