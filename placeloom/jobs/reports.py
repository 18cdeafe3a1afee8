"""Reports on the feed, the catalog and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.analytics import deliveries, inventory, searches
from placeloom.catalog import Catalog
from placeloom.operators.ancestry import AncestorTraversal
from placeloom.operators.opening_times import with_intervals
from placeloom.sources.tables import read_table, write_table
from placeloom.sources.workspace import resolve_output_folder


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of each string column per batch."""
    return deliveries.profile_columns(read_table(spark, data_dir, "place_feed"))


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place and city counts, per batch and cumulatively."""
    return deliveries.estimate_distinct_counts(
        read_table(spark, data_dir, "place_feed")
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog values that differ from each place's latest feed record."""
    return deliveries.detect_attribute_drift(
        read_table(spark, data_dir, "place_feed"), Catalog.from_folder(spark, data_dir)
    )


def place_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history (SCD Type 2) of every place in the feed."""
    history = deliveries.build_version_history(
        read_table(spark, data_dir, "place_feed")
    )
    return write_table(history, resolve_output_folder(spark, output_dir))


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the catalog that reference missing rows."""
    return inventory.find_dangling_references(Catalog.from_folder(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up catalog size and completeness by city, region, country and grand total."""
    return inventory.rollup_by_geography(Catalog.from_folder(spark, data_dir))


def top_brands_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by place count per region and top category."""
    return inventory.find_top_brands(Catalog.from_folder(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often pairs of tags co-occur on the same place."""
    return inventory.compute_tag_cooccurrence(Catalog.from_folder(spark, data_dir))


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per map tile at four zoom levels, for heat maps."""
    return inventory.count_places_per_tile(read_table(spark, data_dir, "places"))


def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each place's opening hours into (weekday, opening minute, closing minute) rows."""
    return with_intervals(read_table(spark, data_dir, "places")).selectExpr(
        "id", "inline(intervals)"
    )


def place_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's root venue and depth, or the cycle that prevents resolving them."""
    return AncestorTraversal(read_table(spark, data_dir, "places")).ancestry()


def venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tenants, brands and hierarchy levels within each venue."""
    return AncestorTraversal(read_table(spark, data_dir, "places")).totals()


def open_now_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places in each request's results that were open at request time."""
    search_log = read_table(spark, data_dir, "search_requests")
    return searches.count_open_at_request_time(
        search_log, Catalog.from_folder(spark, data_dir)
    )


def place_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each searchable place's exposure in search results."""
    search_log = read_table(spark, data_dir, "search_requests")
    return searches.compute_exposure(search_log, Catalog.from_folder(spark, data_dir))


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently searched cities, categories and names."""
    return searches.find_frequent_terms(read_table(spark, data_dir, "search_requests"))
