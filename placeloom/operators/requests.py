"""Parse JSON search requests into typed criteria, apply defaults and assign a status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.binding import evaluate_once
from placeloom.functions.json_text import (
    is_json_container,
    prefix_scalars,
    parse_object_members,
    get_scalar_member,
)
from placeloom.functions.text import decimal_number, normalized_columns
from placeloom.functions.wkt import wkt_kind
from placeloom.operators.joins import join_table
from placeloom.operators.settings import SearchDefaults
from placeloom.operators.views import category_paths

# Request keys and their maximum value lengths. Longer values are truncated.
TEXT_CRITERIA = {"country": 4, "region": 8, "city": 50, "name": 150, "category": 250}
NUMBER_CRITERIA = {"latitude": 50, "longitude": 50, "radius": 50}
AREA_KEY = "polygonWKT"

CRITERIA = [*TEXT_CRITERIA, *NUMBER_CRITERIA, "polygon_wkt"]


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return `request_id`, `body` and `columns` once per request. Repeats are exact duplicates."""
    return log_df.select("request_id", "body", *columns).distinct()


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Replace `body` with its `form` ('empty', 'invalid' or 'criteria') and the nine `CRITERIA`.

    A body is a JSON object, or an array whose first element is one. Blank text becomes null (no
    filter), a blank number becomes 0 and any other non-numeric value becomes null. All criteria
    are null unless the form is 'criteria'.
    """
    first_element_sql = r"IF(marked RLIKE r'\A\s*\[', get(from_json(marked, 'array<string>'), 0), marked)"
    members = F.when(
        F.expr(r"request RLIKE r'\A\s*\{'"), parse_object_members("request")
    )
    raw_criteria = {
        key: F.substring(get_scalar_member("members", key), 1, max_length)
        for key, max_length in {**TEXT_CRITERIA, **NUMBER_CRITERIA}.items()
    }
    typed_criteria = {
        key: (
            F.when(F.expr(f"rtrim({key}) = ''"), 0.0).otherwise(decimal_number(key))
            if key in NUMBER_CRITERIA
            else F.expr(f"IF(rtrim({key}) != '', {key}, NULL)")
        )
        for key in CRITERIA
    }
    form = (
        F.when(F.expr("coalesce(rtrim(body), '') IN ('', '{}')"), "empty")
        .when(
            F.expr("members IS NULL OR (abs(latitude) > 90 AND longitude IS NOT NULL)"),
            "invalid",
        )
        .when(F.isnotnull("polygon_wkt") & wkt_kind("polygon_wkt").isNull(), "invalid")
        .otherwise("criteria")
    )
    return (
        requests_df.withColumn(
            "marked", F.when(is_json_container("body"), prefix_scalars("body"))
        )
        .withColumn("request", F.expr(first_element_sql))
        .withColumn("members", evaluate_once(members))
        .withColumns(
            {**raw_criteria, "polygon_wkt": get_scalar_member("members", AREA_KEY)}
        )
        .withColumns(typed_criteria)
        .withColumn("form", evaluate_once(form))
        .selectExpr(
            *(column for column in requests_df.columns if column != "body"),
            "form",
            *(f"IF(form = 'criteria', {key}, NULL) AS {key}" for key in CRITERIA),
        )
    )


def apply_defaults(parsed_df: DataFrame, defaults: SearchDefaults) -> DataFrame:
    """Apply the default centre and radius to empty requests, and replace any radius of 0 or less.

    The `defaulted` column records which defaults were applied.
    """
    defaulted_sql = "CASE WHEN form = 'empty' THEN 'all' WHEN radius <= 0 THEN 'radius' ELSE 'none' END"
    return parsed_df.withColumn("defaulted", F.expr(defaulted_sql)).withColumns(
        {
            "latitude": F.expr(
                f"IF(defaulted = 'all', {defaults.latitude}D, latitude)"
            ),
            "longitude": F.expr(
                f"IF(defaulted = 'all', {defaults.longitude}D, longitude)"
            ),
            "radius": F.expr(f"IF(defaulted = 'none', radius, {defaults.radius}D)"),
        }
    )


def with_status(
    parsed_df: DataFrame, cities_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Add each request's match counts, `n_cities` and `n_categories`, and its `status`."""
    with_cities_df = _count_matches(
        parsed_df,
        cities_df,
        "n_cities",
        country="country_code",
        region="region",
        city="name",
    )
    with_counts_df = _count_matches(
        with_cities_df,
        category_paths(categories_df),
        "n_categories",
        category="top_category",
    )
    status_sql = """
        CASE WHEN form = 'invalid' THEN 'invalid_request'
             WHEN n_cities = 0 THEN 'no_cities'
             WHEN n_categories = 0 THEN 'no_categories'
             ELSE 'ok' END"""
    return with_counts_df.withColumn("status", F.expr(status_sql))


def _count_matches(
    parsed_df: DataFrame, lookup_df: DataFrame, output_col: str, **columns: str
) -> DataFrame:
    """Count the lookup rows matching each request's non-null criteria; null for invalid requests.

    A cube precomputes the count for every subset of the criteria, so one equi-join is enough.
    """
    lookup_keys = normalized_columns(**columns)
    counts_df = (
        lookup_df.withColumns(lookup_keys)
        .cube(*lookup_keys)
        .count()
        .selectExpr(f"array({', '.join(lookup_keys)}) AS _asked", "count AS _count")
    )
    join_key = F.array(
        *normalized_columns(**{criterion: criterion for criterion in columns}).values()
    )
    return join_table(
        parsed_df.withColumn("_asked", join_key), counts_df, "_asked", "left"
    ).selectExpr(
        *parsed_df.columns,
        f"IF(form = 'invalid', NULL, coalesce(_count, 0)) AS {output_col}",
    )
