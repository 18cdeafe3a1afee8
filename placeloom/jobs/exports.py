"""Jobs that export the catalog to other formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.catalog import Catalog
from placeloom.plans import exports
from placeloom.sources.tables import read_table
from placeloom.sources.workspace import resolve_output_folder


def json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the searchable places as JSON Lines."""
    return exports.export_json_lines(
        Catalog.from_folder(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog as CSV files in the delivery format."""
    return exports.export_csv(
        Catalog.from_folder(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def map_tile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the searchable places as one GeoJSON FeatureCollection per map tile."""
    return exports.export_map_tiles(
        Catalog.from_folder(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def spatial_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the places clustered by location and return each place's grid cell."""
    exported_places = exports.export_by_location(
        read_table(spark, data_dir, "places"), resolve_output_folder(spark, output_dir)
    )
    return exported_places.select("id", "latitude", "longitude", "cell_x", "cell_y")
