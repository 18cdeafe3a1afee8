"""Proximity jobs: radius searches, nearest neighbours, clustering and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placeloom.analytics import catchments, duplicates, neighbours
from placeloom.catalog import Catalog
from placeloom.sources.tables import read_table, repartition_if_small


def _read_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_centres")


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site to the places within its radius."""
    return catchments.find_places_within_radius(
        _read_centres(spark, data_dir),
        repartition_if_small(_places(spark, data_dir)),
        "id",
    )


def tag_search(
    spark: SparkSession,
    data_dir: str,
    top_category: str = "food and drink",
    tags: Sequence[str] = ("espresso", "pastry"),
) -> DataFrame:
    """Join each site to the places within its radius that have all the given tags."""
    tagged_places = catchments.filter_places_by_tags(
        Catalog.from_folder(spark, data_dir), top_category, tags
    )
    return catchments.find_places_within_radius(
        _read_centres(spark, data_dir), tagged_places, "id", "location_name"
    )


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five named places nearest to each site."""
    return catchments.find_k_nearest_places(
        _read_centres(spark, data_dir), _places(spark, data_dir)
    )


def approx_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of places within each site's radius."""
    return catchments.estimate_place_counts(
        _read_centres(spark, data_dir), _places(spark, data_dir)
    )


def catchment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category distribution of the places in each site's catchment."""
    return catchments.compute_category_mix(
        _read_centres(spark, data_dir), Catalog.from_folder(spark, data_dir)
    )


def site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten sites to maximize the number of distinct places covered."""
    return catchments.select_sites_greedily(
        _read_centres(spark, data_dir), _places(spark, data_dir)
    )


def nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitors within 2 km of each chain outlet, and find the nearest one."""
    return neighbours.find_nearest_competitors(_places(spark, data_dir))


def category_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often places in each pair of top categories are co-located within 200 m."""
    return neighbours.compute_colocation(Catalog.from_folder(spark, data_dir))


def commercial_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into districts by density, and return each place's role in its cluster."""
    return neighbours.cluster_districts(_places(spark, data_dir))


def misplaced_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose coordinates are implausibly far from their city."""
    return neighbours.find_spatial_outliers(_places(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of places within 50 m whose names have an edit distance of at most two."""
    return duplicates.find_duplicate_pairs(_places(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster probable duplicates, and select the canonical id for each cluster."""
    return duplicates.find_duplicate_clusters(_places(spark, data_dir))
