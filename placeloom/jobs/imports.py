"""End-to-end catalog import and refresh jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.analytics.inventory import compute_column_counts
from placeloom.catalog import Catalog
from placeloom.operators.joins import join_table
from placeloom.operators.views import catalog_listing
from placeloom.plans.batch_search import search_all
from placeloom.plans.importing import ImportRun, import_deliveries
from placeloom.plans.refresh import Directory, upgrade_placeholders
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.csv_files import read_deliveries, restore_files
from placeloom.sources.tables import read_table
from placeloom.sources.workspace import resolve_output_folder


def _init_catalog_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CatalogStore:
    return CatalogStore(spark, resolve_output_folder(spark, output_dir)).start_from(
        data_dir
    )


def incremental_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import pending batches into the stored catalog, and return all places."""
    store = _init_catalog_store(spark, data_dir, output_dir)
    import_deliveries(read_table(spark, data_dir, "place_feed"), store)
    return catalog_listing(store.catalog())


def csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files, import them into the catalog, and return all places."""
    store = _init_catalog_store(spark, data_dir, output_dir)
    csv_dir = store.new_folder("files")
    restore_files(read_table(spark, data_dir, "place_csv_lines"), csv_dir)
    import_deliveries(read_deliveries(spark, csv_dir), store, source="csv")
    return catalog_listing(store.catalog())


def catalog_first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the whole feed into an empty catalog as a single batch, and return all places."""
    store = CatalogStore(spark, resolve_output_folder(spark, output_dir)).start_empty()
    feed = read_table(spark, data_dir, "place_feed")
    import_deliveries(feed.withColumn("batch_no", F.lit(1)), store)
    return catalog_listing(store.catalog())


def import_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate an import that fails midway, restart it, and return the import ledger.

    The first half of the batches is committed. For the rest, only the quarantined rows and new
    dimension rows are written. The restart recovers using only the catalog's location.
    """
    store = _init_catalog_store(spark, data_dir, output_dir)
    feed = read_table(spark, data_dir, "place_feed")
    batch_midpoint = feed.selectExpr("min(batch_no) / 2 + max(batch_no) / 2").first()[0]
    import_deliveries(feed.where(F.col("batch_no") < batch_midpoint), store)
    ImportRun(store).stage_dimensions(feed)

    reopened_store = CatalogStore(spark, store.location)
    import_deliveries(feed, reopened_store)
    return reopened_store.read("ledger").drop("source")


def import_then_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import pending batches, replay the logged searches, and flag new places in the results."""
    store = _init_catalog_store(spark, data_dir, output_dir)
    import_deliveries(read_table(spark, data_dir, "place_feed"), store)
    results, _ = search_all(
        read_table(spark, data_dir, "search_requests"), store.catalog()
    )
    existing_places = read_table(spark, data_dir, "places").selectExpr(
        "id", "false AS is_new"
    )
    return join_table(results, existing_places, "id", "left").selectExpr(
        "request_id",
        "id",
        "parent_id",
        "city_name",
        "category",
        "location_name",
        "is_new IS NULL AS is_new",
    )


def placeholder_upgrade_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill stored placeholders from late-arriving records, and return them."""
    store = _init_catalog_store(spark, data_dir, output_dir)
    return upgrade_placeholders(read_table(spark, data_dir, "place_feed"), store)


def place_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each place's latest feed record into the place directory, and return its entries."""
    directory = Directory(spark, resolve_output_folder(spark, output_dir))
    directory.upsert(
        read_table(spark, data_dir, "place_feed"), read_table(spark, data_dir, "places")
    )
    return directory.entries()


def catalog_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the catalog to a new location, read it back, and return per-column counts."""
    store = CatalogStore(spark, resolve_output_folder(spark, output_dir))
    store.save(Catalog.from_folder(spark, data_dir))
    return compute_column_counts(store.catalog())
