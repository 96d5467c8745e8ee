"""Retention policy for the request log: expired partitions are reduced to request counts per country."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.functions.utc import utc_day
from ipatlas.operators.locate import Locator
from ipatlas.operators.snapshots import date_filter_sql
from ipatlas.session import create_empty_df
from ipatlas.sources.daily import replace_days
from ipatlas.sources.tables import Tables
from ipatlas.sources.versioned import AppendTable
from ipatlas.storage import glob_paths, resolve_hadoop_path, new_folder_path

_LOG_SCHEMA = "request_id BIGINT, ts TIMESTAMP, visitor_id BIGINT, ip STRING, day DATE"
_COUNTS_SCHEMA = "day DATE, file_name STRING, country_name STRING, requests BIGINT"
_PERIOD_DAYS = (14, 7, 7)


class RetainedLog:
    """A request log in ``<folder>/log/day=<UTC day>``, with counts of expired requests in ``<folder>/counts``.

    Counts record their source file, which makes expiry idempotent: files left by an interrupted run are not counted
    twice, while late-arriving files in an expired partition are still counted. Concurrent writes are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log_folder = f"{folder}/log"
        self.counts = AppendTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)

    def days(self) -> dict[dt.date, str]:
        """Return the partition path for each day in the log."""
        paths = glob_paths(self.spark, f"{self.log_folder}/day=[0-9]*")
        return {dt.date.fromisoformat(path.rpartition("=")[2]): path for path in paths}

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read requests from the given partition paths (all by default), adding each row's source ``file_name``."""
        paths = (
            glob_paths(self.spark, f"{self.log_folder}/day=*")
            if paths is None
            else paths
        )
        if not paths:
            return create_empty_df(self.spark, f"{_LOG_SCHEMA}, file_name STRING")
        df = (
            self.spark.read.schema(_LOG_SCHEMA)
            .option("basePath", self.log_folder)
            .parquet(*paths)
        )
        return df.select("*", "_metadata.file_name")

    def expire(
        self,
        today: dt.date,
        retention_days: int,
        locator: Locator,
        delete_fn: Callable[[str], None],
    ) -> None:
        """Aggregate and then delete the partitions older than the ``retention_days`` days ending with ``today``.

        The library never deletes caller-supplied folders, so the caller provides ``delete_fn``. It is called with each
        expired partition's path after the counts are committed. Retained partitions are neither read nor written.
        """
        if retention_days < 1:
            raise ValueError("the period must be at least one day")
        expired = {
            day: path
            for day, path in self.days().items()
            if (today - day).days >= retention_days
        }
        if not expired:
            return
        processed = (
            self.counts.read()
            .filter(date_filter_sql("day", list(expired)))
            .select("day", "file_name")
        )
        counts = _count_requests_by_country(
            self.read(list(expired.values())), locator, "day", "file_name"
        )
        self.counts.write(
            max(self.counts.steps(), default=-1) + 1,
            counts.join(processed, processed.columns, "left_anti"),
        )
        for path in expired.values():
            delete_fn(path)

    def summary(self, locator: Locator) -> DataFrame:
        """Return ``expired_requests`` and ``kept_requests`` per ``day`` and ``country_name``."""
        expired = self.counts.read().selectExpr(
            "day", "country_name", "requests AS expired", "0L AS kept"
        )
        retained = _count_requests_by_country(self.read(), locator, "day").selectExpr(
            "day", "country_name", "0L", "requests"
        )
        totals = (F.sum(name).alias(f"{name}_requests") for name in ("expired", "kept"))
        return expired.union(retained).groupBy("day", "country_name").agg(*totals)


def expire_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated requests to a new log, apply retention periods of 14, 7 and 7 days, and return a summary.

    Each period ends on the day of the latest request. Requests are partitioned by the UTC day of their timestamp.
    """
    tables = Tables(spark, data_dir)
    log = RetainedLog(spark, new_folder_path(spark, "retained-log"))
    deduplicated = tables.requests.groupBy("request_id").agg(
        F.expr("min(struct(ts, visitor_id, ip)) AS first")
    )
    replace_days(
        deduplicated.select("request_id", "first.*").withColumn("day", utc_day("ts")),
        log.log_folder,
    )
    written_partitions = log.days()
    locator = tables.locator().stored()

    def delete_partition(folder: str) -> None:
        if folder not in written_partitions.values():
            raise RuntimeError(f"{folder} was not written by this run")
        file_system, path = resolve_hadoop_path(spark, folder)
        if not file_system.delete(path, True):
            raise OSError(f"could not remove {folder}")

    for retention_days in _PERIOD_DAYS if written_partitions else ():
        log.expire(max(written_partitions), retention_days, locator, delete_partition)
    return log.summary(locator)


def _count_requests_by_country(
    requests: DataFrame, locator: Locator, *group_cols: str
) -> DataFrame:
    return (
        locator.answer(with_ip_num(requests))
        .groupBy(*group_cols, "country_name")
        .agg(F.expr("count(*) AS requests"))
    )
