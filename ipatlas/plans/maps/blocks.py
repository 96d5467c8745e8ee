"""Geospatial analysis of the current blocks, including those with invalid networks. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.functions.geo import has_coordinates
from ipatlas.operators.components import with_components
from ipatlas.operators.joins import LookupTable
from ipatlas.operators.medians import compute_geometric_medians
from ipatlas.operators.proximity import find_nearest_targets
from ipatlas.plans.maps.traffic import POINT_COLUMNS
from ipatlas.session import run_in_parallel
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint

_CELLS_PER_DEGREE = 4
_GRID_COLUMNS = 360 * _CELLS_PER_DEGREE


def nearest_named_city(
    spark: SparkSession, data_dir: str, radius_km: float = 50
) -> DataFrame:
    """For each block with coordinates but no city name, find the city of the nearest block that has one.

    The ID, name and distance are null if there is no such block within ``radius_km``.
    """
    tables = Tables(spark, data_dir)
    blocks, city_index = run_in_parallel(
        spark,
        lambda: _get_geolocated_blocks(tables),
        lambda: tables.place_index("city_name").stored(),
    )
    located = city_index.attach(blocks)
    blocks_without_city = located.filter("city_name IS NULL").select(
        "block_ord", *POINT_COLUMNS
    )
    city_points = (
        located.filter("city_name IS NOT NULL")
        .groupBy(*POINT_COLUMNS)
        .agg(F.expr("min(geoname_id) AS target_id"))
    )
    nearest = find_nearest_targets(
        blocks_without_city.select(*POINT_COLUMNS).distinct(), city_points, radius_km
    )
    nearest_city_lookup = LookupTable.stored(
        city_index.attach(nearest.withColumnRenamed("target_id", "geoname_id"))
    )
    return nearest_city_lookup.attach(blocks_without_city, POINT_COLUMNS).selectExpr(
        "block_ord", "geoname_id AS nearest_geoname_id", "city_name", "distance_km"
    )


def country_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each country's blocks, which is robust to outlier coordinates."""
    tables = Tables(spark, data_dir)
    blocks, country_index = run_in_parallel(
        spark,
        lambda: _get_geolocated_blocks(tables),
        lambda: tables.place_index("country_name"),
    )
    located = country_index.attach(blocks).filter("country_name IS NOT NULL")
    return compute_geometric_medians(located, "country_name").withColumnRenamed(
        "weight", "blocks"
    )


def metro_areas(spark: SparkSession, data_dir: str, min_blocks: int = 3) -> DataFrame:
    """Label each dense quarter-degree grid cell with its area, a connected component of adjacent dense cells.

    An area's ID is its lowest ``block_ord``. Cells are adjacent at edges and corners, but not across a pole.
    """
    cells = checkpoint(
        _get_geolocated_blocks(Tables(spark, data_dir))
        .groupBy(
            F.expr(f"int(floor(latitude * {_CELLS_PER_DEGREE})) AS lat_index"),
            F.expr(
                f"int(floor(IF(longitude = 180, -180, longitude) * {_CELLS_PER_DEGREE})) AS lon_index"
            ),
        )
        .agg(F.expr("count(*) AS blocks"), F.expr("min(block_ord) AS first_ord"))
        .filter(f"blocks >= {min_blocks:d}")
        .selectExpr("*", f"{_cell_id_sql(0, 0)} AS cell")
    )
    # Adjacency is symmetric, so edges to four of the eight neighbours cover every pair.
    neighbour_ids_sql = ", ".join(
        _cell_id_sql(*offset) for offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = cells.selectExpr(
        "cell AS src", f"explode(array({neighbour_ids_sql})) AS dst"
    )
    labelled_cells = with_components(
        cells, "cell", edges.join(cells.selectExpr("cell AS dst"), "dst", "left_semi")
    )
    areas = labelled_cells.groupBy("component").agg(
        F.expr("min(first_ord) AS area_id"),
        F.expr("count(*) AS area_cells"),
        F.expr("sum(blocks) AS area_blocks"),
    )
    return (
        LookupTable.stored(areas)
        .attach(labelled_cells, ["component"])
        .select(
            "lat_index", "lon_index", "blocks", "area_id", "area_cells", "area_blocks"
        )
    )


def _get_geolocated_blocks(tables: Tables) -> DataFrame:
    return tables.blocks.current.filter(has_coordinates()).select(
        "block_ord", "geoname_id", *POINT_COLUMNS
    )


def _cell_id_sql(lat_offset: int, lon_offset: int) -> str:
    return f"bigint(lat_index + {lat_offset}) * {_GRID_COLUMNS} + pmod(lon_index + {lon_offset}, {_GRID_COLUMNS})"
