"""Forecast hourly requests per country over a two-day horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.utc import epoch_hour_weekday, hour_start
from ipatlas.plans.traffic.by_time import HourlyTraffic
from ipatlas.sources.tables import Tables

_HORIZON_DAYS = 2
_HALF_LIFE_DAYS = 10
# Clip spikes to this cap so they do not distort the daily seasonality.
_BURST_CAP_SQL = "2 * typical + 5"
# Smoothing prior: a weekday with fewer expected requests than this has its factor shrunk strongly towards 1.
_WEEKDAY_PRIOR = 20


def forecast_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``forecast`` and ``actual`` hourly requests per country for the log's last two UTC days.

    This is a backtest: the model is fitted on earlier days only, showing how well capacity could have been planned.
    """
    traffic = HourlyTraffic.of(Tables(spark, data_dir))
    return forecast_hours(
        traffic.counts,
        traffic.first_day,
        traffic.last_day - _HORIZON_DAYS + 1,
        _HORIZON_DAYS,
    )


def forecast_hours(
    hourly_counts: DataFrame, first_day: int, start_day: int, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from epoch day ``start_day``, using the hourly counts since ``first_day``.

    The forecast is the country's recency-weighted daily seasonality multiplied by a weekday factor shared by
    all countries. Window functions run only over country-hour aggregates, never over individual requests.
    """
    start_hour = start_day * 24
    hours_sql = f"explode(sequence({first_day * 24}L, {start_hour + horizon_days * 24 - 1}L)) AS hour"
    country_hours = (
        hourly_counts.filter(f"hour < {start_hour}")
        .select("country_name")
        .distinct()
        .selectExpr("*", hours_sql)
    )
    hour_window = "OVER (PARTITION BY country_name, pmod(hour, 24))"
    weekday_window = "OVER (PARTITION BY weekday)"
    return (
        country_hours.join(hourly_counts, ["country_name", "hour"], "left")
        .selectExpr(
            "* EXCEPT (requests)",
            "coalesce(requests, 0) AS actual",
            f"hour < {start_hour} AS is_past",
        )
        .withColumn("weekday", epoch_hour_weekday("hour"))
        .selectExpr(
            "*", f"percentile(IF(is_past, actual, NULL), 0.5) {hour_window} AS typical"
        )
        .selectExpr(
            "*",
            f"IF(is_past, least(actual, {_BURST_CAP_SQL}), 0) AS seen",
            f"IF(is_past, pow(0.5, ({start_hour} - hour) / {24 * _HALF_LIFE_DAYS}), 0) AS recency",
        )
        .selectExpr(
            "*",
            f"try_divide(sum(seen * recency) {hour_window}, sum(recency) {hour_window}) AS rhythm",
        )
        .selectExpr(
            "*",
            f"(sum(seen * recency) {weekday_window} + {_WEEKDAY_PRIOR})"
            f" / (sum(rhythm * recency) {weekday_window} + {_WEEKDAY_PRIOR}) AS weekday_factor",
        )
        .filter("NOT is_past")
        .select(
            "country_name",
            hour_start("hour").alias("hour_start"),
            "actual",
            F.expr("round(coalesce(rhythm * weekday_factor, 0), 6) AS forecast"),
        )
    )
