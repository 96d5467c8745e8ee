"""Jobs that inspect the downloaded archives without publishing their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS, has_geoname
from ipatlas.operators.snapshots import collect_distinct_dates
from ipatlas.session import create_empty_df
from ipatlas.sources.archives import Release, archive_lines, describe_archives
from ipatlas.sources.datasets import ENGLISH_PLACES_PATTERN, PLACES
from ipatlas.sources.tables import Tables


def read_archive_lines(
    spark: SparkSession, data_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Return the numbered lines of every archive member that matches ``pattern``. Unreadable archives are logged."""
    return archive_lines(Tables(spark, data_dir).archives, pattern)


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archive a ``verdict``: ``unreadable``, ``incomplete``, ``repeat`` (same-day duplicate) or ``ok``."""
    archives = describe_archives(Tables(spark, data_dir).archives)
    originals = archives.groupBy("release_date", "digest").agg(
        F.expr("min(archive_id) AS archive_id")
    )
    return archives.join(
        originals.selectExpr("archive_id", "true AS is_original"), "archive_id", "left"
    ).selectExpr(
        "archive_id",
        "release_date",
        "size_bytes",
        "CASE WHEN state != 'usable' THEN state WHEN is_original THEN 'ok' ELSE 'repeat' END AS verdict",
        "members",
        "unpacked_bytes",
    )


def localize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places of the latest usable release, falling back to English where a German name is null.

    ``english_names`` counts the names that used the fallback. An empty string is a valid name and is not replaced.
    """
    archives = Tables(spark, data_dir).archives
    members = [PLACES.member, ENGLISH_PLACES_PATTERN]
    releases = (
        Release.unpack(archives, day, members)
        for day in reversed(collect_distinct_dates(archives, "release_date"))
    )
    release = next((release for release in releases if release.is_usable), None)
    if release is None:
        return create_empty_df(spark, f"{PLACES.schema}, english_names INT")
    german = _read_deduplicated_places(release, PLACES.member, "de")
    english = _read_deduplicated_places(release, ENGLISH_PLACES_PATTERN, "en")
    fallback_count = " + ".join(
        f"int(de.{name} IS NULL AND en.{name} IS NOT NULL)" for name in NAME_COLUMNS
    )
    return german.join(english, "geoname_id", "full").selectExpr(
        "geoname_id",
        *(f"coalesce(de.{name}, en.{name}) AS {name}" for name in NAME_COLUMNS),
        f"{fallback_count} AS english_names",
    )


def _read_deduplicated_places(
    release: Release, member: str, language: str
) -> DataFrame:
    order_cols = ["archive_id", "member", "line_no"]
    first_record_sql = f"min_by(struct({', '.join(NAME_COLUMNS)}), struct({', '.join(order_cols)})) AS {language}"
    records = PLACES.clean(
        release.records(member, list(PLACES.columns), order_cols), keep=order_cols
    )
    return (
        records.groupBy("geoname_id")
        .agg(F.expr(first_record_sql))
        .filter(has_geoname())
    )
