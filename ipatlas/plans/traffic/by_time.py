"""Traffic aggregated by UTC day and hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import lookup_status
from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.functions.utc import epoch_hour, hour_start, utc_day
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint_with_stats

_BASELINE_DAYS = 7


@dataclass(frozen=True)
class HourlyTraffic:
    """``requests`` per ``country_name`` and epoch ``hour``, with the first and last epoch day of the full log."""

    counts: DataFrame
    first_day: int
    last_day: int

    @classmethod
    def of(cls, tables: Tables) -> HourlyTraffic:
        """Count geolocated requests in a single pass over the log."""
        located = tables.locator(["country_name"]).match(with_ip_num(tables.requests))
        counts = located.groupBy("country_name", epoch_hour("ts").alias("hour")).agg(
            F.expr("count(*) AS requests")
        )
        counts, bounds = checkpoint_with_stats(
            counts, first="coalesce(min(hour), 0)", last="coalesce(max(hour), 0)"
        )
        return cls(
            counts.filter("country_name IS NOT NULL"),
            bounds["first"] // 24,
            bounds["last"] // 24,
        )


def lookup_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, distinct ``inputs`` and daily ``share`` for each day and ``lookup_status``."""
    tables = Tables(spark, data_dir)
    daily_ip_counts = tables.requests.groupBy(utc_day("ts").alias("day"), "ip").count()
    return (
        tables.locator(place_columns=())
        .match(with_ip_num(daily_ip_counts))
        .groupBy("day", lookup_status().alias("lookup_status"))
        .agg(F.expr("sum(count) AS requests"), F.expr("count(ip) AS inputs"))
        .selectExpr("*", "requests / sum(requests) OVER (PARTITION BY day) AS share")
    )


def traffic_spikes(
    spark: SparkSession, data_dir: str, factor: float = 3, min_requests: int = 10
) -> DataFrame:
    """Find the hours in which a country's request count exceeds ``factor`` times its ``baseline``.

    The baseline is the mean for the same hour over the previous seven days. The first week of the log is
    excluded because its baseline is incomplete.
    """
    traffic = HourlyTraffic.of(Tables(spark, data_dir))
    baseline_window = (
        "PARTITION BY country_name, pmod(hour, 24) ORDER BY hour "
        f"RANGE BETWEEN {_BASELINE_DAYS * 24} PRECEDING AND 24 PRECEDING"
    )
    return (
        traffic.counts.selectExpr(
            "*", f"coalesce(sum(requests) OVER ({baseline_window}), 0) AS earlier"
        )
        .filter(
            f"hour >= {(traffic.first_day + _BASELINE_DAYS) * 24} AND requests >= {min_requests}"
        )
        .filter(f"requests * {_BASELINE_DAYS} > earlier * {factor}")
        .withColumn("hour_start", hour_start("hour"))
        .selectExpr(
            "country_name",
            "hour_start",
            "requests",
            f"earlier / {_BASELINE_DAYS} AS baseline",
        )
    )
