"""Jobs that compare each blocks snapshot with the previous one. Duplicate networks keep only their first row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.geo import distance_km, has_coordinates
from ipatlas.functions.ipv4 import cidr_text
from ipatlas.operators.changes import pair_consecutive_versions
from ipatlas.sources.tables import Tables

# A change in any of these columns creates a new version of a network.
TRACKED_COLUMNS = ("geoname_id", "latitude", "longitude")

# Limits the rank error of percentile_approx to 0.1% of the rows.
_QUANTILE_ACCURACY = 1000


def block_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks that each release ``added``, ``removed`` or ``changed`` (in geoname id or coordinates)."""
    unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in TRACKED_COLUMNS)
    change_type = f"CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' WHEN NOT ({unchanged}) THEN 'changed' END"
    return (
        pair_consecutive_versions(Tables(spark, data_dir).blocks, TRACKED_COLUMNS)
        .withColumns(
            {
                "network": cidr_text("range_start", "prefix_len"),
                "change": F.expr(change_type),
            }
        )
        .filter("change IS NOT NULL")
        .select(
            "snapshot_date", "network", "change", "old_geoname_id", "new_geoname_id"
        )
    )


def approx_move_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the networks that ``moved`` between valid coordinates per release, with approximate distance percentiles."""
    old_coords = ("old_latitude", "old_longitude")
    new_coords = ("new_latitude", "new_longitude")
    quantiles = (
        f"percentile_approx(km, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS km"
    )
    return (
        pair_consecutive_versions(
            Tables(spark, data_dir).blocks, ["latitude", "longitude"]
        )
        .filter(has_coordinates(*old_coords) & has_coordinates(*new_coords))
        .filter("old_latitude != new_latitude OR old_longitude != new_longitude")
        .withColumn("km", distance_km(*old_coords, *new_coords))
        .groupBy("snapshot_date")
        .agg(F.expr("count(*) AS moved"), F.expr(quantiles))
        .selectExpr(
            "snapshot_date",
            "moved",
            "km[0] AS p50_km",
            "km[1] AS p90_km",
            "km[2] AS p99_km",
        )
    )
