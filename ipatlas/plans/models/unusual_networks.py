"""Detect anomalous networks that behave like scanners, bots or proxies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.ipv4 import cidr_text, network_start, filter_valid_addresses
from ipatlas.functions.utc import epoch_hour
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.ordering import rank_in_slices
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint


class _AnomalySignal(NamedTuple):
    """The behaviour a high value indicates, the SQL that computes it, and a minimum spread for low-variance data."""

    behaviour: str
    sql: str
    least_spread: float


# Counts are log-transformed. Shares are smoothed so that low-traffic networks are not flagged by chance.
_ANOMALY_SIGNALS = {
    "address_spread": _AnomalySignal("scanner", "ln(addresses)", 0.5),
    "addresses_per_visitor": _AnomalySignal(
        "scanner", "ln(1 + addresses / (1 + visitors))", 0.5
    ),
    "roaming_visitors": _AnomalySignal("scanner", "roaming / (requests + 2)", 0.5),
    "volume": _AnomalySignal("bot", "ln(requests)", 0.5),
    "burst": _AnomalySignal("bot", "ln(peak_hour)", 0.5),
    "night_share": _AnomalySignal("bot", "at_night / (requests + 20)", 0.25),
    "no_visitor_share": _AnomalySignal(
        "bot", "without_visitor / (requests + 20)", 0.25
    ),
    "visitors_per_address": _AnomalySignal(
        "proxy", "ln(1 + visitors / addresses)", 0.5
    ),
    "listed_proxy_share": _AnomalySignal("proxy", "via_proxy / (requests + 20)", 0.25),
}
_ANOMALY_THRESHOLD = 2


def detect_unusual_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every /24 in the request log by anomaly score.

    Each signal's baseline is its median over all networks, and its spread is the distance from there to the 95th
    percentile; both are robust to outliers. ``score`` is the L2 norm of the positive deviations, scaled by spread.
    At a score of 2 or more, ``behaviour`` is ``scanner``, ``bot`` or ``proxy``, according to ``strongest_signal``.
    """
    scored = checkpoint(score_networks(build_network_profiles(Tables(spark, data_dir))))
    ranked = rank_in_slices(scored, [], "slice", "start", "position").withColumn(
        "network", cidr_text("start", 24)
    )
    profile_columns = ("country_name", "requests", "addresses", "visitors")
    return ranked.select(
        "position",
        "network",
        *profile_columns,
        "score",
        "behaviour",
        "strongest_signal",
    )


def build_network_profiles(tables: Tables) -> DataFrame:
    """Aggregate deduplicated requests per /24, keyed by ``start``, into the counts the anomaly signals use."""
    requests = filter_valid_addresses(tables.requests).withColumn(
        "hour", epoch_hour("ts")
    )
    group_keys = ("ip_num", "visitor_id", "hour")
    request_counts = (
        requests.select("request_id", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS requests"))
    )
    locator = tables.locator(
        ["country_name", "utc_offset_minutes"], block_columns=["is_anonymous_proxy"]
    )
    activity = checkpoint(
        locator.match(request_counts)
        .withColumn("start", network_start("ip_num", 24))
        .selectExpr(
            "start",
            *group_keys,
            "requests",
            "country_name",
            "IF(is_anonymous_proxy = 1, requests, 0) AS via_proxy",
            "IF(pmod(hour + utc_offset_minutes DIV 60, 24) BETWEEN 1 AND 4, requests, 0) AS at_night",
        )
    )
    hourly_counts = activity.groupBy("start", "hour").agg(*_sum_columns("requests"))
    peak_counts = hourly_counts.groupBy("start").agg(
        F.expr("max(requests) AS peak_hour")
    )
    return (
        _aggregate_address_stats(activity)
        .join(_aggregate_visitor_stats(activity), "start")
        .join(peak_counts, "start")
    )


def score_networks(profiles: DataFrame) -> DataFrame:
    """Add ``score``, ``strongest_signal``, ``behaviour`` and a ``slice`` key that sorts by descending score."""
    signals = checkpoint(
        profiles.selectExpr(
            "*",
            *(f"{signal.sql} AS {name}" for name, signal in _ANOMALY_SIGNALS.items()),
        )
    )
    baselines = signals.selectExpr(
        *(f"percentile_approx({name}, array(0.5, 0.95))" for name in _ANOMALY_SIGNALS)
    ).collect()[0]

    deviation_exprs = []
    for (name, signal), quantiles in zip(_ANOMALY_SIGNALS.items(), baselines):
        median, p95 = quantiles or (0.0, 0.0)
        deviation_sql = f"greatest(({name} - {median!r}D) / {max(p95 - median, signal.least_spread)!r}D, 0)"
        deviation_exprs.append(
            f"struct({deviation_sql} AS excess, '{name}' AS signal, '{signal.behaviour}' AS behaviour)"
        )
    return (
        signals.selectExpr("*", f"array({', '.join(deviation_exprs)}) AS excesses")
        .selectExpr(
            "* EXCEPT (excesses)",
            "round(sqrt(aggregate(excesses, 0D, (total, e) -> total + e.excess * e.excess)), 2) AS score",
            "array_max(excesses) AS strongest",
        )
        .selectExpr(
            "* EXCEPT (strongest)",
            "IF(strongest.excess > 0, strongest.signal, NULL) AS strongest_signal",
            f"IF(score >= {_ANOMALY_THRESHOLD}, strongest.behaviour, 'normal') AS behaviour",
            "shiftright(start, 24) - 256 * bigint(round(score * 100)) AS slice",
        )
    )


def _aggregate_address_stats(activity: DataFrame) -> DataFrame:
    """Aggregate address stats per network, taking the country from its busiest address with a known country."""
    sum_exprs = _sum_columns("requests", "via_proxy", "at_night")
    country_sql = "max_by(country_name, struct(country_name IS NOT NULL, requests, -ip_num)) AS country_name"
    address_counts = activity.groupBy("start", "ip_num", "country_name").agg(*sum_exprs)
    return address_counts.groupBy("start").agg(
        *sum_exprs, F.expr("count(*) AS addresses"), F.expr(country_sql)
    )


def _aggregate_visitor_stats(activity: DataFrame) -> DataFrame:
    """Aggregate visitor stats per network. ``roaming`` weights each request by ln(its visitor's network count)."""
    visitor_counts = activity.groupBy("start", "visitor_id").agg(
        *_sum_columns("requests")
    )
    networks_per_visitor = (
        visitor_counts.filter("visitor_id IS NOT NULL")
        .groupBy("visitor_id")
        .agg(F.expr("count(*) AS networks"))
    )
    return (
        LookupTable.stored(networks_per_visitor)
        .attach(visitor_counts, ["visitor_id"])
        .groupBy("start")
        .agg(
            F.expr("count(visitor_id) AS visitors"),
            F.expr("sum(requests * ln(coalesce(networks, 1))) AS roaming"),
            F.expr("sum(IF(visitor_id IS NULL, requests, 0)) AS without_visitor"),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]
