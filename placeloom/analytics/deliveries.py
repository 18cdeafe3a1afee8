"""Delivery reports: data profiling, and comparisons between batches and against the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import match_form
from placeloom.operators.arrivals import with_id_form
from placeloom.operators.validation import get_accepted_rows, get_latest_rows
from placeloom.operators.views import with_brand, with_category
from placeloom.schemas import DELIVERY_TYPES, DELIVERY_MAX_LENGTHS
from placeloom.sources.tables import repartition_if_small

_DRIFT_COLUMNS = [
    "location_name",
    "postal_code",
    "operation_hours",
    "brand_id",
    "top_category",
    "sub_category",
]
_VERSIONED_COLUMNS = [
    "location_name",
    "brand_id",
    "top_category",
    "sub_category",
    "parent_id",
    "operation_hours",
]
_SKETCH_LOG_SIZE = 14


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and length stats per string column and batch."""
    column_structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS value,"
        f" int({DELIVERY_MAX_LENGTHS.get(name, 'NULL')}) AS width)"
        for name, dtype in DELIVERY_TYPES.items()
        if dtype == "string"
    )
    agg_exprs = [
        "sum(count) AS n_rows",
        "sum(IF(value IS NULL, count, 0)) AS n_null",
        "sum(IF(form = '', count, 0)) AS n_empty",
        "count(value) AS n_distinct",
        "count(DISTINCT form) AS n_match_forms",
        "max(length(value)) AS max_length",
        "sum(IF(length(value) > width, count, 0)) AS n_too_long",
    ]
    return (
        repartition_if_small(deliveries)
        .selectExpr("batch_no", f"inline(array({column_structs_sql}))")
        .groupBy("batch_no", "column_name", "width", "value")
        .count()
        .withColumn("form", match_form("value"))
        .groupBy("batch_no", "column_name")
        .agg(*map(F.expr, agg_exprs))
    )


def find_key_conflicts(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Find place and brand ids that are duplicated within a batch or already exist in the catalog.

    A single variant is a harmless duplicate; several are a conflict that the import must resolve.
    """
    normalized_texts = F.array(
        match_form("location_name"), match_form("postal_code")
    ).alias("texts")
    place_conflicts = _find_entity_conflicts(
        "place",
        deliveries,
        catalog.places,
        "id",
        F.struct(normalized_texts, "latitude", "longitude"),
    )
    stored_brands = catalog.brands.withColumnRenamed("name", "brand")
    return place_conflicts.union(
        _find_entity_conflicts(
            "brand", deliveries, stored_brands, "brand_id", match_form("brand")
        )
    )


def _find_entity_conflicts(
    entity: str, deliveries: DataFrame, stored: DataFrame, key: str, variant: Column
) -> DataFrame:
    """Find the key conflicts for one entity type.

    To avoid skew from hot keys, rows are aggregated before joining to `stored` on the key alone.
    """
    comparison_columns = {"natural_key": match_form(key), "variant": variant}
    stored = stored.withColumns(comparison_columns).selectExpr(
        "natural_key AS stored_key", "variant AS kept"
    )
    group_columns = ["batch_no", "natural_key"]
    return (
        deliveries.where(f"{key} IS NOT NULL")
        .withColumns(comparison_columns)
        .groupBy(*group_columns, "variant")
        .count()
        .join(stored, F.expr("natural_key = stored_key AND variant = kept"), "left")
        .groupBy(group_columns)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count_if(kept IS NULL) AS n_other_variants"),
        )
        .join(stored, F.expr("natural_key = stored_key"), "left")
        .withColumn("is_stored", F.isnotnull("stored_key"))
        .selectExpr(
            "batch_no",
            f"'{entity}' AS entity",
            "natural_key",
            "n_rows + int(is_stored) AS n_rows",
            "n_other_variants + int(is_stored) AS n_variants",
            "is_stored",
        )
        .where("n_rows > 1")
    )


def detect_attribute_drift(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per stored place and attribute that differs in its latest accepted delivery."""
    latest_deliveries = (
        get_latest_rows(deliveries)
        .withColumn(
            "sub_category", F.expr("IF(top_category IS NULL, NULL, sub_category)")
        )
        .selectExpr(
            "id_form", "batch_no", f"struct({', '.join(_DRIFT_COLUMNS)}) AS new"
        )
    )
    comparison_structs_sql = ", ".join(
        f"struct('{name}' AS attribute, batch_no,"
        f" {name} AS stored_value, new.{name} AS delivered_value)"
        for name in _DRIFT_COLUMNS
    )
    matched_places = with_id_form(catalog.places).join(latest_deliveries, "id_form")
    return (
        with_category(
            with_brand(matched_places, catalog.brands, "left"),
            catalog.categories,
            "left",
        )
        .selectExpr("id", f"inline(array({comparison_structs_sql}))")
        .where(~match_form("stored_value").eqNullSafe(match_form("delivered_value")))
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build each delivered place's SCD Type 2 history, with validity [`from_batch`, `to_batch`)."""
    place_window = Window.partitionBy("id_form").orderBy("batch_no")
    return (
        get_accepted_rows(deliveries)
        .withColumn("state", F.array(*map(match_form, _VERSIONED_COLUMNS)))
        .withColumn("before", F.lag("state").over(place_window))
        .where("NOT state <=> before")
        .withColumn("version", F.row_number().over(place_window))
        .withColumn("to_batch", F.lead("batch_no").over(place_window))
        .selectExpr(
            "id_form AS id",
            "version",
            "batch_no AS from_batch",
            "to_batch",
            *_VERSIONED_COLUMNS,
        )
    )


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids and cities, per batch and cumulatively.

    Theta sketches keep the smallest hashes, so they merge across batches and don't depend on row
    order or duplicates. Their standard error here is 0.8%. The cumulative union's window processes
    only one row per batch.
    """
    city_columns = ["city", "region", "country_code"]
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in city_columns)
    )
    hashes = {
        "ids": F.when(F.isnotnull("id"), F.xxhash64(match_form("id"))),
        "cities": F.when(is_complete, F.xxhash64(*map(match_form, city_columns))),
    }
    sketches = [
        F.theta_sketch_agg(hashes[name], _SKETCH_LOG_SIZE).alias(name)
        for name in hashes
    ]
    cumulative_template = (
        f"theta_union_agg({{}}, {_SKETCH_LOG_SIZE}) OVER (ORDER BY batch_no)"
    )
    return (
        deliveries.groupBy("batch_no")
        .agg(F.expr("count(*) AS n_rows"), *sketches)
        .selectExpr(
            "batch_no",
            "n_rows",
            *(f"theta_sketch_estimate({name}) AS {name}_in_batch" for name in hashes),
            *(
                f"theta_sketch_estimate({cumulative_template.format(name)}) AS {name}_so_far"
                for name in hashes
            ),
        )
    )
