"""Denormalized views of the catalog: searchable places, search results and their JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.binding import evaluate_once
from placeloom.functions.geojson import point_to_geojson, shape_to_geojson
from placeloom.functions.json_text import (
    is_json_container,
    build_json_object,
    format_nested_members,
    format_text_members,
)
from placeloom.operators.geometry_columns import with_shape
from placeloom.operators.joins import join_table, prefetch_sizes
from placeloom.operators.links import get_parent_ids, with_parent_id
from placeloom.sources.tables import repartition_if_small

# The fields of a search result, in order.
RESULT_COLUMNS = [
    "id",
    "parent_id",
    "country_code",
    "region_code",
    "city_name",
    "point",
    "category",
    "sub_category",
    "polygon",
    "location_name",
    "postal_code",
    "operation_hours",
]


def category_paths(categories: DataFrame) -> DataFrame:
    """Flatten categories into `top_category`, its key and `sub_category`, dropping orphans."""
    parents = categories.selectExpr("category_key AS parent_key", "name AS parent_name")
    return (
        categories.join(parents, "parent_key", "left")
        .where("parent_key IS NULL OR parent_name IS NOT NULL")
        .selectExpr(
            "category_key",
            "coalesce(parent_key, category_key) AS top_category_key",
            "coalesce(parent_name, name) AS top_category",
            "IF(parent_key IS NULL, NULL, name) AS sub_category",
        )
    )


def with_category(
    df: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `category_paths` columns by joining on `category_key`."""
    return join_table(df, category_paths(categories), "category_key", how)


def with_city(df: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Add `city`, `region` and `country_code` by joining on `city_key`."""
    return join_table(df, cities.withColumnRenamed("name", "city"), "city_key", how)


def with_brand(df: DataFrame, brands: DataFrame, how: str = "inner") -> DataFrame:
    """Add `brand_id` and `brand` by joining on `brand_key`."""
    return join_table(df, brands.withColumnRenamed("name", "brand"), "brand_key", how)


def searchable_places(
    catalog: Catalog, subset_df: DataFrame | None = None
) -> DataFrame:
    """Return the places that have a city and a top category, joined to both dimensions."""
    places = repartition_if_small(catalog.places) if subset_df is None else subset_df
    return with_city(with_category(places, catalog.categories), catalog.cities)


def with_dimensions(places: DataFrame, catalog: Catalog) -> DataFrame:
    """Left-join the brand, category and city dimensions; unmatched keys yield nulls."""
    lookups = {
        "brand_key": catalog.brands.withColumnRenamed("name", "brand"),
        "category_key": category_paths(catalog.categories),
        "city_key": catalog.cities.withColumnRenamed("name", "city"),
    }
    prefetch_sizes(*lookups.values())
    for join_key, lookup_df in lookups.items():
        places = join_table(places, lookup_df, join_key, "left")
    return places


def denormalize_places(catalog: Catalog, *hint_columns: str) -> DataFrame:
    """Return all places with parent id, brand, categories and city; unmatched keys yield nulls."""
    places = catalog.hinted_places.select(*catalog.places.columns, *hint_columns)
    return with_dimensions(with_parent_id(places, catalog.places), catalog)


def catalog_listing(catalog: Catalog, *extra_columns: str) -> DataFrame:
    """Return one denormalized row per place, with its tag count and any stored `extra_columns`."""
    n_tags = F.expr("count(DISTINCT tag_key) AS n_tags")
    return (
        with_dimensions(catalog.hinted_places, catalog)
        .join(get_parent_ids(catalog.places, catalog.places), "place_key", "left")
        .join(catalog.place_tags.groupBy("place_key").agg(n_tags), "place_key", "left")
        .selectExpr(
            "id",
            "parent_id",
            "brand_id",
            "brand",
            "top_category",
            "sub_category",
            "country_code",
            "region",
            "city",
            "postal_code",
            "location_name",
            "latitude",
            "longitude",
            "operation_hours",
            "geometry_type",
            "coalesce(n_tags, 0) AS n_tags",
            *extra_columns,
        )
    )


def build_result_rows(matched_df: DataFrame, places: DataFrame) -> DataFrame:
    """Convert `searchable_places` rows to search results, looking up parents in `places`."""
    return select_result_columns(with_parent_id(matched_df, places))


def select_result_columns(matched_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows that already have a `parent_id` to search results, preserving row order."""
    return (
        with_shape(matched_df, "footprint")
        .withColumns(
            {"point": point_to_geojson(), "polygon": shape_to_geojson("shape")}
        )
        .withColumnsRenamed(
            {"region": "region_code", "city": "city_name", "top_category": "category"}
        )
        .select(*RESULT_COLUMNS, *extra_columns)
    )


def render_result_documents(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `id` and a single-line JSON `document` for each search result, omitting null fields.

    Opening hours are embedded as stored if they are a JSON object or array, and omitted otherwise.
    """
    single_line_hours = F.expr(r"translate(operation_hours, '\n\r', '  ')")
    hours = F.when(is_json_container("operation_hours"), single_line_hours)
    document = build_json_object(
        format_text_members(
            "id", "parent_id", "country_code", "region_code", "city_name"
        ),
        *format_nested_members({"point": F.col("point")}),
        format_text_members("category", "sub_category"),
        *format_nested_members({"polygon": F.col("polygon")}),
        format_text_members("location_name", "postal_code"),
        *format_nested_members({"operation_hours": hours}),
    )
    return results.select(
        "id", evaluate_once(document).alias("document"), *extra_columns
    )
