"""Individual import steps as standalone jobs, for previewing or auditing an import."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placeloom.analytics import deliveries
from placeloom.catalog import Catalog
from placeloom.functions.text import normalized_columns
from placeloom.functions.wkt import has_positions
from placeloom.operators import arrivals, dimensions, keys, links, validation
from placeloom.plans.importing import append_places
from placeloom.session import run_concurrently
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.csv_files import read_deliveries, restore_files
from placeloom.sources.tables import read_table, write_table
from placeloom.sources.workspace import materialise, resolve_output_folder


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_feed")


def _read_accepted_and_stored(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return validation.get_accepted_rows(_read_feed(spark, data_dir)), read_table(
        spark, data_dir, "places"
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files and read them as typed rows; quarantine malformed lines."""
    folder = resolve_output_folder(spark, output_dir)
    restore_files(read_table(spark, data_dir, "place_csv_lines"), f"{folder}/files")
    parsed = read_deliveries(spark, f"{folder}/files")
    malformed = parsed.where("bad_line IS NOT NULL").select("batch_no", "bad_line")
    write_table(malformed, f"{folder}/quarantine")
    return parsed


def row_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write feed rows partitioned by validation status: accepted, or quarantined with reasons."""
    validated = validation.with_validation_status(_read_feed(spark, data_dir))
    written = write_table(
        validated, resolve_output_folder(spark, output_dir), partition_by=("verdict",)
    )
    return written.select("batch_no", "id", "location_name", "verdict", "reasons")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stable 64-bit key for every place, brand, city, category and tag in the feed."""
    return keys.build_hashed_keys(_read_feed(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place and brand ids that are duplicated within a batch or already in the catalog."""
    return deliveries.find_key_conflicts(
        _read_feed(spark, data_dir), Catalog.from_folder(spark, data_dir)
    )


def _append_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    find_new: Callable[[DataFrame, Catalog, int], DataFrame],
) -> DataFrame:
    """Write a catalog table with the feed's new rows appended, and return the new rows."""
    catalog = Catalog.from_folder(spark, data_dir)
    key_offset = keys.get_key_offsets(catalog, [table])[table]
    new_rows = materialise(find_new(_read_feed(spark, data_dir), catalog, key_offset))
    write_table(
        catalog.extended(**{table: new_rows}).table(table),
        resolve_output_folder(spark, output_dir),
    )
    return new_rows


def brand_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the brand dimension with the feed's new brands appended, and return the new rows."""
    new_rows = _append_new_rows(
        spark, data_dir, output_dir, "brands", dimensions.new_brands
    )
    return new_rows.select("brand_id", "name", "first_batch")


def city_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the city dimension with the feed's new cities appended, and return the new rows."""
    new_rows = _append_new_rows(
        spark, data_dir, output_dir, "cities", dimensions.new_cities
    )
    return new_rows.select("name", "region", "country_code", "first_batch")


def category_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the category tree with the feed's new roots and children, and return the new rows."""
    new_rows = _append_new_rows(
        spark, data_dir, output_dir, "categories", dimensions.new_categories
    )
    return new_rows.select("level", "root", "name", "first_batch")


def tag_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's new tags, the categories they need, and the rows whose tags are skipped."""
    folder = resolve_output_folder(spark, output_dir)
    feed = _read_feed(spark, data_dir)
    catalog = Catalog.from_folder(spark, data_dir)
    key_offsets = keys.get_key_offsets(catalog, ["categories", "tag_names"])
    new_categories = dimensions.new_categories(feed, catalog, key_offsets["categories"])
    categories, _ = run_concurrently(
        spark,
        lambda: write_table(new_categories, f"{folder}/categories"),
        lambda: write_table(dimensions.skipped_tags(feed), f"{folder}/skipped"),
    )
    tags = dimensions.build_new_tags(
        feed, catalog.extended(categories=categories), key_offsets["tag_names"]
    )
    return write_table(tags, f"{folder}/tag_names").selectExpr(
        "root AS top_category", "name", "first_batch"
    )


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog's brand, city and category keys for each feed row."""
    resolved = dimensions.resolve_keys(
        _read_feed(spark, data_dir), Catalog.from_folder(spark, data_dir)
    )
    return resolved.select(
        "batch_no", "id", "brand_key", "city_key", "top_category_key", "category_key"
    )


def poi_tag_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's normalized place-tag pairs that are not yet in the catalog."""
    feed = _read_feed(spark, data_dir)
    catalog = Catalog.from_folder(spark, data_dir)
    pairs = arrivals.find_new_place_tags(
        feed, catalog, arrivals.with_id_form(catalog.places)
    )
    bridge_rows = pairs.selectExpr(
        "id_form AS id",
        "tag_form[0] AS top_category",
        "tag_form[1] AS tag",
        "first_batch",
    )
    return write_table(bridge_rows, resolve_output_folder(spark, output_dir))


def import_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the brand names and tags that an import would ignore in otherwise accepted rows."""
    catalog = Catalog.from_folder(spark, data_dir)
    columns = ["batch_no", "id", "brand_id", "brand", "top_category", "category_tags"]
    accepted = materialise(
        validation.get_accepted_rows(_read_feed(spark, data_dir)).select(columns)
    )
    extended_catalog = catalog.extended(
        brands=dimensions.new_brands(accepted, catalog, base=0)
    )
    return dimensions.build_notices(accepted, extended_catalog.brands)


def poi_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append places with new ids to the places table, and return the new rows."""
    store = CatalogStore(spark, resolve_output_folder(spark, output_dir)).start_from(
        data_dir
    )
    return append_places(_read_feed(spark, data_dir), store).select(
        "id",
        "batch_no",
        "postal_code",
        "location_name",
        "latitude",
        "longitude",
        "operation_hours",
        "geometry_type",
        has_positions("footprint").alias("has_footprint"),
    )


def orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent ids that the feed references before the parent record has arrived."""
    return arrivals.find_missing_parents(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "places")
    )


def placeholder_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a placeholder for each missing parent, derived from one of its children."""
    placeholders = arrivals.new_placeholders(
        *_read_accepted_and_stored(spark, data_dir)
    )
    city_columns = normalized_columns(
        country_code="country_code", region="region", city="city"
    )
    written = write_table(
        placeholders.drop("id_form", "polygon_wkt"),
        resolve_output_folder(spark, output_dir),
    )
    return written.withColumns(city_columns).select(
        "id",
        "batch_no",
        "child_id",
        "latitude",
        "longitude",
        *city_columns,
        "geometry_type",
        has_positions("footprint").alias("has_footprint"),
        "location_name",
        "postal_code",
        "operation_hours",
    )


def parent_link(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's parent links with the stored ones, and write both old and new values."""
    merged = links.merge_links(*_read_accepted_and_stored(spark, data_dir))
    return write_table(merged, resolve_output_folder(spark, output_dir))
