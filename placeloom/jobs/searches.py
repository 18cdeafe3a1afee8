"""Search jobs for single requests, request logs and individual filters."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.analytics.corrections import suggest_corrections
from placeloom.analytics.inventory import expand_categories
from placeloom.catalog import Catalog
from placeloom.operators import filters, requests
from placeloom.operators.settings import FACTORY_DEFAULTS, get_search_defaults
from placeloom.operators.views import build_result_rows, searchable_places, with_city
from placeloom.plans.batch_search import search_all
from placeloom.plans.responses import (
    build_distinct_responses,
    paged_responses,
    respond_to_all,
)
from placeloom.plans.search import search
from placeloom.sources.tables import read_enriched_places, read_table, write_table
from placeloom.sources.workspace import resolve_output_folder

# Default arguments for the single-search jobs.
EXAMPLE_REQUEST = json.dumps(
    {
        "country": "XA",
        "region": "MV",
        "city": "Orsavelle",
        "category": "Food and Drink",
        "name": "Tolvique Coffee",
        "latitude": "33.4886",
        "longitude": "-112.0738",
        "radius": "1000",
        "polygonWKT": "POLYGON ((-112.078 33.485, -112.06 33.484, -112.062 33.499, "
        "-112.079 33.494, -112.078 33.485))",
    }
)
EXAMPLE_NAME = "tolvique coffee"
EXAMPLE_AREA = (
    "POLYGON ((-112.1 33.47, -112.05 33.465, -112.069 33.488, -112.055 33.51, -112.095 33.505, "
    "-112.1 33.47), (-112.082 33.484, -112.076 33.484, -112.076 33.491, -112.082 33.491, "
    "-112.082 33.484))"
)
EXAMPLE_CITY_FILTERS = {
    "country": {"country": "xa"},
    "region": {"region": "mv"},
    "city": {"city": "ORSAVELLE "},
    "all_three": {"country": "XA", "region": "MV", "city": "Orsavelle"},
}


def _read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    return read_table(spark, data_dir, "search_requests"), Catalog.from_folder(
        spark, data_dir
    )


def poi_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: str | None = EXAMPLE_REQUEST,
) -> DataFrame:
    """Run one JSON request, write its response in ordered parts and return the matching places."""
    result = search(Catalog.from_folder(spark, data_dir), request)
    result.write_response(resolve_output_folder(spark, output_dir))
    return result.rows


def default_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an empty request, which returns the places around the configured centre."""
    return poi_search(spark, data_dir, output_dir, request="{}")


def batch_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the matching places for each logged request, and write out the invalid requests."""
    matches, invalid_requests = search_all(*_read_log_and_catalog(spark, data_dir))
    write_table(invalid_requests, resolve_output_folder(spark, output_dir))
    return matches


def search_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON response or error document for every logged request."""
    return write_table(
        respond_to_all(*_read_log_and_catalog(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
    )


def response_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cache of the response parts and frequency of each distinct logged search."""
    return build_distinct_responses(*_read_log_and_catalog(spark, data_dir))


def response_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Write the response to every logged request, paginated so that page size stays bounded."""
    pages = paged_responses(*_read_log_and_catalog(spark, data_dir), page_size)
    return write_table(pages, resolve_output_folder(spark, output_dir))


def poi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all searchable places, formatted as search results."""
    catalog = Catalog.from_folder(spark, data_dir)
    return build_result_rows(searchable_places(catalog), catalog.places)


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged requests and parse each into its `form` and nine typed criteria."""
    return requests.parse_requests(
        requests.deduplicate_requests(read_table(spark, data_dir, "search_requests"))
    )


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's centre and radius after applying the configured defaults."""
    defaults = get_search_defaults(read_table(spark, data_dir, "search_settings"))
    valid_requests = request_parse(spark, data_dir).where("form != 'invalid'")
    return requests.apply_defaults(valid_requests, defaults).selectExpr(
        "request_id",
        "latitude",
        "longitude",
        "radius",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS has_centre",
        "defaulted",
    )


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation status and its matching city and category counts."""
    catalog = Catalog.from_folder(spark, data_dir)
    validated_requests = requests.with_status(
        request_parse(spark, data_dir), catalog.cities, catalog.categories
    )
    return validated_requests.select("request_id", "status", "n_cities", "n_categories")


def request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each request with an unknown city or category."""
    return suggest_corrections(*_read_log_and_catalog(spark, data_dir))


def city_filter(
    spark: SparkSession,
    data_dir: str,
    named_filters: Mapping[str, Mapping[str, str]] = EXAMPLE_CITY_FILTERS,
) -> DataFrame:
    """Return the places matching each named country/region/city filter, in a single scan."""
    cities = read_table(spark, data_dir, "cities")
    cities_per_filter = [
        filters.filter_cities(cities, **criteria).withColumn("filter_name", F.lit(name))
        for name, criteria in named_filters.items()
    ]
    places = with_city(
        read_table(spark, data_dir, "places"),
        reduce(DataFrame.union, cities_per_filter),
    )
    return places.select("filter_name", "id", "country_code", "region", "city")


def name_filter(
    spark: SparkSession, data_dir: str, name: str = EXAMPLE_NAME
) -> DataFrame:
    """Return the places matching `name`, ignoring case and trailing spaces."""
    places = filters.filter_by_name(read_enriched_places(spark, data_dir), name)
    return places.select("id", "location_name", "postal_code", "latitude", "longitude")


def category_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each searchable category name into the categories it covers, with place counts."""
    return expand_categories(Catalog.from_folder(spark, data_dir))


def radius_search(
    spark: SparkSession,
    data_dir: str,
    latitude: float = FACTORY_DEFAULTS.latitude,
    longitude: float = FACTORY_DEFAULTS.longitude,
    radius_m: float = 1000.0,
) -> DataFrame:
    """Return the places within `radius_m` of a point, with their distance from it."""
    places = filters.filter_within_radius(
        read_table(spark, data_dir, "places"), latitude, longitude, radius_m
    )
    return places.select("id", "location_name", "distance_m")


def polygon_search(
    spark: SparkSession, data_dir: str, area: str = EXAMPLE_AREA
) -> DataFrame:
    """Return the places whose footprint intersects the WKT geometry `area`."""
    places = filters.filter_intersecting(read_enriched_places(spark, data_dir), area)
    return places.select("id", "location_name")
