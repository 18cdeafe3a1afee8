"""'Did you mean' suggestions for requests whose city or category has no match in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import match_form, normalized_columns
from placeloom.operators.joins import measure_and_join, materialize_and_join
from placeloom.operators.requests import (
    deduplicate_requests,
    parse_requests,
    with_status,
)
from placeloom.operators.similar_names import deletion_variants_sql
from placeloom.session import run_concurrently
from placeloom.sources.workspace import materialise

_MAX_EDIT_DISTANCE = 2
_UNMATCHED_TERM_COLUMNS = ["criterion", "asked_form", "whereabouts"]


def suggest_corrections(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Suggest the closest name within two edits for each request's unmatched `criterion`.

    Ties in edit distance favour cities in the requested region and country, and root categories
    over subcategories, then the smallest key. When a subcategory matches, its root is suggested.
    """
    parsed_requests = parse_requests(deduplicate_requests(log))
    validated_requests = with_status(
        parsed_requests, catalog.cities, catalog.categories
    )
    criteria_sql = """stack(2, 'city', city, n_cities, whereabouts,
                           'category', category, n_categories, slice(whereabouts, 1, 0))"""
    unmatched_terms = materialise(
        validated_requests.withColumn(
            "whereabouts", F.array(match_form("region"), match_form("country"))
        )
        .selectExpr(
            "request_id", f"{criteria_sql} AS (criterion, asked, n_named, whereabouts)"
        )
        .where("n_named = 0")
        .withColumn("asked_form", match_form("asked"))
    )
    distinct_terms = (
        unmatched_terms.where("asked IS NOT NULL")
        .select(_UNMATCHED_TERM_COLUMNS)
        .distinct()
    )
    cities, categories = run_concurrently(
        log.sparkSession,
        lambda: _find_city_candidates(
            distinct_terms.where("criterion = 'city'"), catalog.cities
        ),
        lambda: _find_category_candidates(
            distinct_terms.where("criterion != 'city'"), catalog.categories
        ),
    )
    best_matches = (
        cities.union(categories)
        .groupBy(_UNMATCHED_TERM_COLUMNS)
        .agg(F.min("candidate").alias("best"))
    )
    return materialize_and_join(
        unmatched_terms, best_matches, _UNMATCHED_TERM_COLUMNS, "left"
    ).select(
        "request_id",
        "criterion",
        "asked",
        "best.suggested_key",
        "best.suggestion",
        "best.n_edits",
    )


def _candidate_struct_sql(penalty_sql: str, key: str) -> str:
    """Build SQL for a candidate struct that sorts by edit distance, then penalty, then key."""
    sort_fields = f"n_edits, int({penalty_sql}) AS handicap, {key} AS key"
    return f"struct({sort_fields}, suggested_key, suggestion) AS candidate"


def _with_fuzzy_matches(unmatched_terms: DataFrame, names: DataFrame) -> DataFrame:
    """Join each term to its closest `name_form` values within the edit limit, adding `n_edits`."""

    def hash_variants(df: DataFrame, column: str) -> DataFrame:
        hashes_sql = f"explode(transform({deletion_variants_sql(column, _MAX_EDIT_DISTANCE)}, s -> xxhash64(s))) AS stem"
        return df.select(column).distinct().selectExpr(column, hashes_sql)

    max_name_length = names.agg(F.max(F.length("name_form"))).scalar()
    eligible_terms = unmatched_terms.where(
        F.length("asked_form") <= max_name_length + _MAX_EDIT_DISTANCE
    )
    ranked_matches = (
        measure_and_join(
            hash_variants(names, "name_form"),
            hash_variants(eligible_terms, "asked_form"),
            "stem",
        )
        .selectExpr(
            "asked_form", "name_form", "levenshtein(asked_form, name_form) AS n_edits"
        )
        .where(f"n_edits <= {_MAX_EDIT_DISTANCE}")
        .distinct()
        .selectExpr(
            "*", "rank() OVER (PARTITION BY asked_form ORDER BY n_edits) AS nearness"
        )
    )
    return measure_and_join(
        unmatched_terms, ranked_matches.where("nearness = 1"), "asked_form"
    )


def _find_city_candidates(unmatched_terms: DataFrame, cities: DataFrame) -> DataFrame:
    """Return candidate cities for each unmatched term.

    Among cities with the same name, only the smallest key overall, per region, per country or per
    region and country can rank first, so the rest are pruned before the join.
    """
    normalized_cities = cities.withColumns(
        normalized_columns(name_form="name", region="region", country="country_code")
    )
    scopes_template = (
        "array(array({0}, {1}), array({0}, NULL), array(NULL, {1}), array(NULL, NULL))"
    )
    best_per_scope = (
        normalized_cities.selectExpr(
            "*", f"explode({scopes_template.format('region', 'country')}) AS shared"
        )
        .groupBy("name_form", "shared")
        .agg(
            F.expr("min(city_key) AS suggested_key"),
            F.expr("min_by(name, city_key) suggestion"),
        )
    )
    probes = _with_fuzzy_matches(unmatched_terms, normalized_cities).selectExpr(
        "*",
        f"explode({scopes_template.format('whereabouts[0]', 'whereabouts[1]')}) AS shared",
    )
    return materialize_and_join(
        probes, best_per_scope, ["name_form", "shared"]
    ).selectExpr(
        *_UNMATCHED_TERM_COLUMNS,
        _candidate_struct_sql("-size(array_compact(shared))", "suggested_key"),
    )


def _find_category_candidates(
    unmatched_terms: DataFrame, categories: DataFrame
) -> DataFrame:
    roots = categories.where("parent_key IS NULL").selectExpr(
        "category_key AS suggested_key", "name AS suggestion"
    )
    category_names = (
        categories.selectExpr(
            "*", "coalesce(parent_key, category_key) AS suggested_key"
        )
        .join(roots, "suggested_key")
        .withColumn("name_form", match_form("name"))
    )
    return materialize_and_join(
        _with_fuzzy_matches(unmatched_terms, category_names),
        category_names,
        "name_form",
    ).selectExpr(
        *_UNMATCHED_TERM_COLUMNS,
        _candidate_struct_sql("parent_key IS NOT NULL", "category_key"),
    )
