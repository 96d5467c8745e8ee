"""Traffic aggregated by place name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.functions.ipv4 import filter_valid_addresses, with_ip_num
from ipatlas.functions.utc import epoch_hour, epoch_hour_weekday
from ipatlas.operators.ordering import top_n_per_group
from ipatlas.session import run_in_parallel
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact counts of geolocated requests, addresses and visitors, from global (``level`` 0) to city (4)."""
    tables = Tables(spark, data_dir)
    # Each address maps to one place, so address counts are additive. Only visitors need a distinct count.
    facts = (
        filter_valid_addresses(tables.requests)
        .groupingSets([["ip_num"], ["ip_num", "visitor_id"]], "ip_num", "visitor_id")
        .agg(
            F.expr("bigint(grouping(visitor_id)) AS addresses"),
            F.expr("count(*) * grouping(visitor_id) AS requests"),
        )
    )
    return (
        tables.locator()
        .found(facts)
        .rollup(*NAME_COLUMNS)
        .agg(
            F.expr(f"int({len(NAME_COLUMNS)} - bit_count(grouping_id())) AS level"),
            F.expr("sum(requests) AS requests"),
            F.expr("sum(addresses) AS addresses"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
        )
        .filter("requests > 0")
        .select("level", *NAME_COLUMNS, "requests", "addresses", "visitors")
    )


def top_cities_per_country(
    spark: SparkSession, data_dir: str, cities: int = 5
) -> DataFrame:
    """Return each country's top cities by request count, with their ``share`` of its requests that have a city.

    Cities with the same name are distinguished by ``geoname_id``.
    """
    tables = Tables(spark, data_dir)
    located = tables.locator(["country_name", "city_name"]).found_in_country(
        with_ip_num(tables.requests)
    )
    city_counts = checkpoint(
        located.filter("city_name IS NOT NULL")
        .groupBy("country_name", "geoname_id", "city_name")
        .agg(F.expr("count(*) AS requests"))
    )
    totals = city_counts.groupBy("country_name").agg(F.expr("sum(requests) AS total"))
    return (
        top_n_per_group(
            city_counts, ["country_name"], "requests DESC, geoname_id", cities
        )
        .join(totals, "country_name")
        .selectExpr(
            "country_name",
            "position",
            "geoname_id",
            "city_name",
            "requests",
            "requests / total AS share",
        )
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's requests by local ``weekday`` (1 is Monday) and ``hour``, using each place's UTC offset."""
    tables = Tables(spark, data_dir)
    located = tables.locator(["country_name", "utc_offset_minutes"]).found_in_country(
        with_ip_num(tables.requests)
    )
    return (
        located.filter("utc_offset_minutes IS NOT NULL")
        .withColumn(
            "local_hour",
            epoch_hour(
                "timestamp_seconds(unix_seconds(ts) + utc_offset_minutes * 60L)"
            ),
        )
        .withColumns(
            {
                "weekday": epoch_hour_weekday("local_hour"),
                "hour": F.expr("int(pmod(local_hour, 24))"),
            }
        )
        .groupBy("country_name", "weekday", "hour")
        .agg(F.expr("count(*) AS requests"))
        .selectExpr(
            "*", "requests / sum(requests) OVER (PARTITION BY country_name) AS share"
        )
    )


def traffic_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's requests by their block's registered country, to reveal foreign hosting and proxies.

    ``registered_country_name`` is null if unknown. ``proxy_requests`` counts requests from blocks flagged as
    anonymous proxies, and ``share`` is relative to all requests located in the country.
    """
    tables = Tables(spark, data_dir)
    prefix = "registered_country_"
    block_index, country_index = run_in_parallel(
        spark,
        lambda: tables.block_index(
            "geoname_id", f"{prefix}geoname_id", "is_anonymous_proxy"
        ),
        lambda: tables.place_index("country_name"),
    )
    counts_by_geoname = (
        block_index.attach(with_ip_num(tables.requests))
        .groupBy("geoname_id", f"{prefix}geoname_id")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(is_anonymous_proxy = 1) AS proxy_requests"),
        )
    )
    return (
        country_index.attach(country_index.attach(counts_by_geoname), prefix=prefix)
        .filter("country_name IS NOT NULL")
        .groupBy(
            "country_name", F.expr(f"{prefix}country_name AS registered_country_name")
        )
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("sum(proxy_requests) AS proxy_requests"),
        )
        .selectExpr(
            "*", "requests / sum(requests) OVER (PARTITION BY country_name) AS share"
        )
    )


def sample_requests_by_country(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` distinct requests per country, each with its sampling ``weight``.

    Rows are selected by a seeded hash of ``request_id``, so row order and duplicates do not affect the sample.
    """
    tables = Tables(spark, data_dir)
    located = tables.locator(["country_name"]).found_in_country(
        with_ip_num(tables.requests)
    )
    deduplicated = located.select("request_id", "ts", "ip", "country_name").distinct()
    totals = deduplicated.groupBy("country_name").agg(F.expr("count(*) AS total"))
    return (
        top_n_per_group(
            deduplicated,
            ["country_name"],
            f"xxhash64(request_id, {seed:d}L), request_id",
            size,
        )
        .join(totals, "country_name")
        .selectExpr(
            "request_id",
            "ts",
            "ip",
            "country_name",
            f"total / least(total, {size:d}) AS weight",
        )
    )
