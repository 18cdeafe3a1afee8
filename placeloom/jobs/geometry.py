"""Geometry jobs for points, footprints and search areas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from placeloom.analytics import footprints
from placeloom.analytics.containment import suggest_parents
from placeloom.catalog import Catalog
from placeloom.operators import geometry_columns
from placeloom.operators.repair import repair_footprints
from placeloom.operators.shape_join import ill_formed, shape_join
from placeloom.operators.simplify import simplify_footprints
from placeloom.session import run_concurrently
from placeloom.sources.tables import read_table, repartition_if_small, write_table
from placeloom.sources.workspace import resolve_output_folder


def point_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point geometry of each feed row, or the error that prevented building it."""
    points = geometry_columns.with_point(read_table(spark, data_dir, "place_feed"))
    return points.select("batch_no", "id", "x", "y", "wrapped", "wkt", "error")


def footprint_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, geometry type, size and bounding box of each feed footprint."""
    shapes = geometry_columns.with_footprint(
        repartition_if_small(read_table(spark, data_dir, "place_feed"))
    )
    count_columns = ["n_members", "n_holes", "n_positions"]
    bbox_columns = ["shape.xmin", "shape.ymin", "shape.xmax", "shape.ymax"]
    return shapes.select(
        "batch_no", "id", "status", "shape.kind", *count_columns, *bbox_columns
    )


def geojson_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all catalog points, catalog footprints and search areas to GeoJSON geometries."""
    places = read_table(spark, data_dir, "places").withColumnRenamed(
        "place_key", "source_id"
    )
    areas = read_table(spark, data_dir, "search_areas").withColumnRenamed(
        "area_id", "source_id"
    )
    sources = {
        "point": geometry_columns.with_point_geojson(places),
        "footprint": geometry_columns.with_geojson(
            repartition_if_small(places), "footprint"
        ),
        "area": geometry_columns.with_geojson(areas, "wkt"),
    }
    columns = ["source_id", "geojson_type", "n_positions", "geojson"]
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS source", *columns)
            for name, df in sources.items()
        ),
    )


def footprint_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground area and perimeter of each catalog footprint."""
    return footprints.measure_footprints(read_table(spark, data_dir, "places"))


def approx_footprint_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate footprint area quantiles per top category, for detecting oversized footprints."""
    return footprints.estimate_area_quantiles(Catalog.from_folder(spark, data_dir))


def footprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag footprints that exclude their own point, self-intersect or are shared by places."""
    return footprints.audit_footprints(read_table(spark, data_dir, "places"))


def footprint_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid footprints where possible, write those rows as a feed and report on each."""
    repaired = repair_footprints(read_table(spark, data_dir, "place_feed"))
    return write_table(repaired, resolve_output_folder(spark, output_dir)).selectExpr(
        "batch_no",
        "id",
        "defect",
        "damaged_wkt",
        "IF(is_repaired, polygon_wkt, NULL) AS repaired_wkt",
        "reasons IS NULL AS is_importable",
    )


def footprint_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify polygonal footprints by dropping vertices that would not be visible on a map."""
    return simplify_footprints(read_table(spark, data_dir, "places"))


def polygon_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each search area to the places it intersects, and quarantine malformed areas."""
    areas = read_table(spark, data_dir, "search_areas")
    places = read_table(spark, data_dir, "places")
    pairs, _ = run_concurrently(
        spark,
        lambda: shape_join(
            repartition_if_small(areas),
            repartition_if_small(places).select("id", "footprint"),
        ),
        lambda: write_table(
            ill_formed(areas, "wkt"), resolve_output_folder(spark, output_dir)
        ),
    )
    return pairs


def area_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share and rank among the branded places in each search area."""
    return footprints.compute_brand_shares(
        read_table(spark, data_dir, "search_areas"),
        Catalog.from_folder(spark, data_dir),
    )


def footprint_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of places whose footprints intersect, and classify their relationship."""
    return footprints.find_overlapping_places(read_table(spark, data_dir, "places"))


def parent_by_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent for each unlinked place located inside a venue."""
    return suggest_parents(read_table(spark, data_dir, "places"))
