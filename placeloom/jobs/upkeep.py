"""Catalog maintenance jobs: compaction, delivery rollback and duplicate merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.text import match_form
from placeloom.operators.views import catalog_listing
from placeloom.plans.importing import import_deliveries
from placeloom.plans.maintenance import compact, merge_duplicates
from placeloom.plans.withdrawal import withdraw
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.tables import read_table, write_table
from placeloom.sources.workspace import resolve_output_folder


def _import_pending_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CatalogStore:
    store = CatalogStore(spark, resolve_output_folder(spark, output_dir)).start_from(
        data_dir
    )
    import_deliveries(read_table(spark, data_dir, "place_feed"), store)
    return store


def catalog_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import pending batches, compact the catalog and return its places with bounding boxes."""
    store = _import_pending_batches(spark, data_dir, output_dir)
    report = compact(store)
    write_table(report.coalesce(1), f"{store.location}/compactions/{store.version}")
    listing = catalog_listing(store.catalog(), "footprint_box")
    return listing.select("*", "footprint_box.*").drop("footprint_box")


def delivery_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_no: int = 3
) -> DataFrame:
    """Import pending batches, roll back `batch_no` and report the effect on each place."""
    store = _import_pending_batches(spark, data_dir, output_dir)

    def read_snapshot(alias: str) -> DataFrame:
        listing = catalog_listing(store.catalog(), "place_key")
        values = F.struct(*listing.drop("id", "place_key").columns)
        return listing.select(
            "place_key", match_form("id").alias("id"), values.alias(alias)
        )

    before = read_snapshot("before")
    withdraw(store, batch_no)
    action_expr = (
        "IF(after IS NULL, 'removed', IF(after = before, 'kept', 'changed')) AS action"
    )
    # `place_key` is stable across a rollback, and both snapshots are already partitioned by it.
    joined = before.join(read_snapshot("after").drop("id"), "place_key", "left")
    return joined.selectExpr("id", action_expr, "after.*")


def duplicate_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate places and return the remaining places with their merge and tag counts."""
    store = CatalogStore(spark, resolve_output_folder(spark, output_dir)).start_from(
        data_dir
    )
    merge_counts = merge_duplicates(store).groupBy("survivor_key").count()
    tag_counts = store.read("place_tags").groupBy("place_key").count()
    return (
        store.read("places")
        .join(merge_counts.toDF("place_key", "n_absorbed"), "place_key", "left")
        .join(tag_counts.toDF("place_key", "n_tags"), "place_key", "left")
        .fillna(0, ["n_absorbed", "n_tags"])
        .drop("postal_code", "latitude", "longitude", "city_key", "geometry_type")
    )
