"""Jobs that validate rows and releases before they are served."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.answers import NAME_COLUMNS, has_geoname
from ipatlas.functions.geo import distance_km, has_coordinates
from ipatlas.functions.ipv4 import cidr_bounds, is_cidr, filter_valid_networks
from ipatlas.operators.as_of import with_place_as_of
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.snapshots import Snapshots
from ipatlas.sources.reports import write_report
from ipatlas.sources.tables import Tables
from ipatlas.storage import new_folder_path


def validate_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid blocks from all snapshots and return one row per block and ``problem``.

    Invalid rows are written unchanged, along with their ``problems``, to ``<output_dir>/quarantine``. The report
    in ``output_dir`` counts every input row as either ``sound`` or ``quarantined``.
    """
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_folder_path(spark, "block-checks")
    observation = Observation()
    checked_blocks = block_problems(tables.blocks.rows, tables.places).observe(
        observation,
        F.expr("count(*) AS blocks"),
        F.expr("count_if(size(problems) = 0) AS sound"),
        F.expr("count_if(size(problems) > 0) AS quarantined"),
    )
    checked_blocks.filter("size(problems) > 0").write.mode("overwrite").parquet(
        f"{output_path}/quarantine"
    )
    write_report(spark, output_path, **observation.get)
    quarantined = spark.read.schema(checked_blocks.schema).parquet(
        f"{output_path}/quarantine"
    )
    return quarantined.selectExpr(
        "block_ord", "explode(problems) AS problem", "snapshot_date"
    )


def block_problems(blocks: DataFrame, places: Snapshots) -> DataFrame:
    """Add a ``problems`` array listing each block's failed checks. It is empty for valid blocks."""
    network_key = ["snapshot_date", "range_start", "prefix_len"]
    duplicates = LookupTable.stored(
        filter_valid_networks(blocks)
        .groupBy(*network_key)
        .agg(F.expr("min(block_ord) AS first_ord"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    parsed = blocks.withColumn("bounds", cidr_bounds("network")).selectExpr(
        "* EXCEPT (bounds)", "bounds.*"
    )
    problems = _collect_failed_checks(
        {
            "bad_network": F.expr("range_start IS NULL"),
            "host_bits": F.col("has_host_bits"),
            "repeated_network": F.expr("first_ord < block_ord"),
            "no_geoname": ~has_geoname(),
            "unknown_geoname": has_geoname() & F.expr("loc_ord IS NULL"),
            "bad_coordinates": F.expr("coalesce(latitude, longitude) IS NOT NULL")
            & ~has_coordinates(),
        }
    )
    return with_place_as_of(duplicates.attach(parsed, network_key), places).select(
        *blocks.columns, problems
    )


def validate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per place and ``problem``: an invalid, duplicate or conflicting ID, or an invalid name."""
    places = Tables(spark, data_dir).places.rows
    return place_problems(places).selectExpr(
        "loc_ord", "explode(problems) AS problem", "snapshot_date"
    )


def place_problems(places: DataFrame) -> DataFrame:
    """Add a ``problems`` array listing each place's failed checks. It is empty for valid places."""
    names_sql = f"array({', '.join(NAME_COLUMNS)})"
    place_key = ["snapshot_date", "geoname_id"]
    duplicates = LookupTable.stored(
        places.filter(has_geoname())
        .groupBy(*place_key)
        .agg(
            F.expr("min(loc_ord) AS first_ord"),
            F.expr(f"min_by({names_sql}, loc_ord) AS first_names"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    empty_or_untrimmed_sql = " OR ".join(
        f"{name} = '' OR {name} != trim({name})" for name in NAME_COLUMNS
    )
    problems = _collect_failed_checks(
        {
            "no_id": ~has_geoname(),
            "repeated_id": F.expr(f"first_ord < loc_ord AND first_names = {names_sql}"),
            "conflicting_id": F.expr(
                f"first_ord < loc_ord AND first_names != {names_sql}"
            ),
            "no_country": F.expr("country_name IS NULL"),
            "untidy_name": F.expr(empty_or_untrimmed_sql),
            # Three-byte database character sets (such as utf8mb3) cannot store code points above U+FFFF.
            "wide_character": F.expr(
                rf"concat_ws('', {', '.join(NAME_COLUMNS)}) RLIKE r'[\x{{10000}}-\x{{10FFFF}}]'"
            ),
        }
    )
    return duplicates.attach(places, place_key).select(*places.columns, problems)


def release_gate(
    spark: SparkSession,
    data_dir: str,
    max_jump_percent: int = 10,
    max_dirty_percent: int = 10,
) -> DataFrame:
    """Assign each snapshot date a ``verdict``: ``incomplete``, ``size_jump``, ``dirty`` or ``pass``.

    ``size_jump`` compares the block count with the previous non-empty snapshot. ``unresolved`` counts the blocks
    whose geoname ID has no matching place on the same date.
    """
    tables = Tables(spark, data_dir)
    place_key = ["snapshot_date", "geoname_id"]
    blocks = tables.blocks.rows.withColumn("is_valid", is_cidr("network"))
    counts_by_id = (
        blocks.selectExpr(
            *place_key, "1 AS blocks", "0 AS places", "int(is_valid IS NOT TRUE) AS bad"
        )
        .union(tables.places.rows.selectExpr(*place_key, "0", "1", "0"))
        .groupBy(*place_key)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in ("blocks", "places", "bad"))
        )
    )
    unresolved_count = F.when(has_geoname() & F.expr("places > 0"), 0).otherwise(
        F.col("blocks")
    )
    daily_counts = counts_by_id.groupBy("snapshot_date").agg(
        F.expr("sum(blocks) AS blocks"),
        F.expr("sum(places) AS places"),
        F.expr("sum(bad) AS bad_networks"),
        F.sum(unresolved_count).alias("unresolved"),
    )
    # There is only one row per day at this point, so an unpartitioned window is cheap.
    previous_blocks_sql = "lag(nullif(blocks, 0)) IGNORE NULLS OVER (ORDER BY snapshot_date) AS previous_blocks"
    return daily_counts.selectExpr("*", previous_blocks_sql).selectExpr(
        "*",
        f"""CASE WHEN blocks = 0 OR places = 0 THEN 'incomplete'
                 WHEN abs(blocks - previous_blocks) * 100 > previous_blocks * {max_jump_percent} THEN 'size_jump'
                 WHEN (bad_networks + unresolved) * 100 > blocks * {max_dirty_percent} THEN 'dirty'
                 ELSE 'pass' END AS verdict""",
    )


def misplaced_blocks(
    spark: SparkSession, data_dir: str, max_km: float = 200
) -> DataFrame:
    """Return the current blocks more than ``max_km`` from the most common coordinates for their geoname ID."""
    blocks = Tables(spark, data_dir).blocks.current.filter(
        has_geoname() & has_coordinates()
    )
    modal_points = LookupTable.stored(
        blocks.groupBy("geoname_id", "latitude", "longitude")
        .count()
        .groupBy("geoname_id")
        .agg(F.expr("min(struct(-count, latitude, longitude)) AS usual"))
        .selectExpr(
            "geoname_id",
            "usual.latitude AS usual_latitude",
            "usual.longitude AS usual_longitude",
        )
    )
    distance = distance_km(
        "latitude", "longitude", "usual_latitude", "usual_longitude"
    ).alias("distance_km")
    return (
        modal_points.attach(blocks, ["geoname_id"], how="inner")
        .select(
            "block_ord", "geoname_id", "usual_latitude", "usual_longitude", distance
        )
        .filter(f"distance_km > {max_km}")
    )


def _collect_failed_checks(checks: Mapping[str, Column]) -> Column:
    failures = (
        F.when(has_failed, F.lit(problem)) for problem, has_failed in checks.items()
    )
    return F.array_compact(F.array(*failures)).alias("problems")
