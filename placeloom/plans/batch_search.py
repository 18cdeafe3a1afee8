"""Run a table of search requests as one batch job.

Criteria are optional, and joining on "criterion is null or matches" would compare every request
with every place. Instead, each request is routed to one of three equi-joins: by polygon, by radius,
or by name and city. Its remaining criteria are applied as conditions within that join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions import geodesy
from placeloom.functions.grids import locality_key
from placeloom.functions.text import hash_key, match_form, normalized_columns
from placeloom.operators.circle_join import circle_join
from placeloom.operators.joins import (
    balanced_join,
    explode_keys,
    measure_and_join,
    materialize_and_join,
    materialize_and_measure,
    prefilter_by_keys,
)
from placeloom.operators.links import get_parent_ids, prefilter_parents
from placeloom.operators.requests import (
    CRITERIA,
    apply_defaults,
    deduplicate_requests,
    parse_requests,
    with_status,
)
from placeloom.operators.settings import get_search_defaults
from placeloom.operators.shape_join import shape_join
from placeloom.operators.sieve import FilterTerms
from placeloom.operators.views import searchable_places
from placeloom.session import run_concurrently
from placeloom.sources.workspace import materialise, repartition_for_reuse

# Columns that `get_matched_places` requires on each match.
MATCH_KEYS = ["place_key", "parent_key"]

# Text criterion -> the column of `searchable_places` that it is compared with.
_CRITERIA_COLUMNS = {
    "category": "top_category",
    "city": "city",
    "region": "region",
    "country": "country_code",
    "name": "location_name",
}
_TEXT_MATCH_SQL = " AND ".join(
    f"(want_{c} IS NULL OR want_{c} = has_{c})" for c in _CRITERIA_COLUMNS
)

# A search's filter term is its name, falling back to its category, then to '' (matches any place).
_TEXT_FILTER_TERMS = FilterTerms(
    of_row="array('', has_category, has_name)",
    of_probe="array(coalesce(want_name, want_category, ''))",
    compared=tuple(
        (f"has_{criterion}", f"want_{criterion}") for criterion in _CRITERIA_COLUMNS
    ),
)


def prepare_requests(
    request_log: DataFrame, catalog: Catalog, *columns: str
) -> DataFrame:
    """Return deduplicated requests with the given columns, a `status` and the effective criteria.

    Requests with identical criteria share a `search_id`, so each search can be evaluated once.
    """
    parsed_df = parse_requests(deduplicate_requests(request_log, *columns))
    effective_df = apply_defaults(
        parsed_df, get_search_defaults(catalog.search_settings)
    )
    return materialise(
        with_status(effective_df, catalog.cities, catalog.categories)
        .withColumns(
            {criterion: match_form(criterion) for criterion in _CRITERIA_COLUMNS}
        )
        .withColumn("search_id", hash_key("status", *CRITERIA))
    )


def distinct_searches(prepared_df: DataFrame) -> DataFrame:
    """Return the distinct `search_id` and criteria of the prepared requests with status 'ok'."""
    return prepared_df.where("status = 'ok'").select("search_id", *CRITERIA).distinct()


def search_all(request_log: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return the results (one row per request and matching place) and the invalid requests."""
    prepared_df = prepare_requests(request_log, catalog)
    output_columns = [
        "id",
        "parent_id",
        "city",
        "top_category",
        "sub_category",
        "location_name",
    ]
    matches = materialise(
        match_places(
            prepared_df.where("status = 'ok'"), ["request_id"], catalog, MATCH_KEYS
        )
    )
    places = get_matched_places(matches, catalog).select(
        "place_key", "n_matches", *output_columns
    )
    results = (
        materialize_and_join(
            matches.drop("parent_key"), places, "place_key", counted="n_matches"
        )
        .select("request_id", *output_columns)
        .withColumnsRenamed({"city": "city_name", "top_category": "category"})
    )
    invalid_df = request_log.join(
        prepared_df.where("status = 'invalid_request'"), "request_id", "left_semi"
    )
    return results, deduplicate_requests(invalid_df)


def get_matched_places(
    matches: DataFrame, catalog: Catalog, num_partitions: int | None = None
) -> DataFrame:
    """Return the `searchable_places` in the materialized matches, with `parent_id` and `n_matches`.

    The places are shuffled once, by `place_key`, into `num_partitions` partitions if specified.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "place_key") if num_partitions else df

    key_counts = materialise(matches.groupBy(MATCH_KEYS).count())
    candidates = prefilter_by_keys(
        catalog.places, key_counts.select("place_key"), or_sifted=True
    )
    places = searchable_places(catalog, candidates)
    match_counts = (
        repartition_by_key(key_counts)
        .groupBy("place_key")
        .agg(F.expr("sum(count) AS n_matches"))
    )
    parents = get_parent_ids(key_counts, prefilter_parents(key_counts, catalog.places))
    return (
        repartition_by_key(places)
        .join(match_counts, "place_key")
        .join(repartition_by_key(parents), "place_key", "left")
    )


def get_places_without_shuffle(matches: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all `searchable_places`, resolving `parent_id` at least for the materialized matches.

    Only places with a parent are shuffled, and only if there are too many parents to broadcast.
    """
    places = searchable_places(catalog, repartition_for_reuse(catalog.places))
    parents = (
        prefilter_parents(
            materialise(matches.select("parent_key").distinct()), catalog.places
        )
        .groupBy(F.expr("place_key AS parent_key"))
        .agg(F.expr("min(id) AS parent_id"))
    )
    children = materialize_and_join(
        places.where("parent_key IS NOT NULL"), parents, "parent_key", "left"
    )
    return places.where("parent_key IS NULL").unionByName(
        children, allowMissingColumns=True
    )


def match_places(
    searches: DataFrame,
    search_columns: Sequence[str],
    catalog: Catalog,
    place_columns: Sequence[str],
) -> DataFrame:
    """Join each search to the places that meet all its criteria and select the given columns.

    `searches` holds criteria from `prepare_requests`. The places are the `searchable_places` plus
    a `locality` column, a sort key that tends to keep nearby places together.
    """
    criteria_df = searches.selectExpr(
        *search_columns,
        *(f"{criterion} AS want_{criterion}" for criterion in _CRITERIA_COLUMNS),
        "latitude AS centre_latitude",
        "longitude AS centre_longitude",
        "radius AS radius_m",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS has_centre",
        "polygon_wkt",
    )
    normalized = {
        f"has_{criterion}": match_form(column)
        for criterion, column in _CRITERIA_COLUMNS.items()
    }
    required_columns = dict.fromkeys(
        [*place_columns, *normalized, "city_key", "latitude", "longitude"]
    )
    places_with_footprints = (
        searchable_places(catalog, repartition_for_reuse(catalog.places))
        .withColumns({**normalized, "locality": locality_key()})
        .select(*required_columns, "footprint")
    )
    places = places_with_footprints.drop("footprint")

    no_polygon_df = criteria_df.where("polygon_wkt IS NULL").drop("polygon_wkt")
    text_condition = F.expr(_TEXT_MATCH_SQL)
    match_dfs = run_concurrently(
        searches.sparkSession,
        lambda: _match_by_area(
            criteria_df.where("polygon_wkt IS NOT NULL"), places_with_footprints
        ),
        lambda: circle_join(
            no_polygon_df.where("has_centre"),
            places,
            text_condition,
            _TEXT_FILTER_TERMS,
        ),
        lambda: _match_by_text(
            no_polygon_df.where("NOT has_centre"), places, catalog.cities
        ),
    )
    return reduce(
        DataFrame.union,
        (df.select(*search_columns, *place_columns) for df in match_dfs),
    )


def _match_by_area(searches: DataFrame, places: DataFrame) -> DataFrame:
    centre_columns = ("centre_latitude", "centre_longitude")
    areas = (
        searches.withColumnRenamed("polygon_wkt", "wkt")
        .where(~F.col("has_centre") | geodesy.is_valid_point(*centre_columns))
        .withColumns(geodesy.position("centre_", *centre_columns))
    )
    within_radius = ~F.col("has_centre") | (
        geodesy.distance("centre_", "") <= F.col("radius_m")
    )
    return shape_join(
        areas,
        places.withColumns(geodesy.position()),
        F.expr(_TEXT_MATCH_SQL) & within_radius,
        _TEXT_FILTER_TERMS,
    )


def _match_by_text(
    searches: DataFrame, places: DataFrame, cities: DataFrame
) -> DataFrame:
    """Join searches to places on name, on name and city, or on `city_key` if no name is given.

    `tier` identifies the join key. A place gets one key per tier in use, so at most three.
    """

    def build_join_keys(prefix: str) -> list[str]:
        return [
            f"xxhash64(0, {prefix}_name)",
            f"xxhash64(1, {prefix}_name, {prefix}_city)",
            "xxhash64(2, city_key)",
        ]

    named_df = searches.where("want_name IS NOT NULL").selectExpr(
        "*", "int(want_city IS NOT NULL) tier"
    )
    unnamed_df = _expand_by_city(
        searches.where("want_name IS NULL"), cities
    ).selectExpr("*", "2 AS tier")
    measured = materialize_and_measure(
        named_df.unionByName(unnamed_df, allowMissingColumns=True)
    )
    return balanced_join(
        explode_keys(
            places, [F.expr(build_join_keys("has")[tier]) for tier in measured.tiers]
        ),
        measured.rows.selectExpr(
            *searches.columns,
            f"array({', '.join(build_join_keys('want'))})[tier] AS bucket",
        ),
        measured,
        condition=F.expr(_TEXT_MATCH_SQL),
        marks=_TEXT_FILTER_TERMS,
    )


def _expand_by_city(searches: DataFrame, cities: DataFrame) -> DataFrame:
    """Expand each search to one row per `city_key` that matches its city, region and country."""
    normalized = normalized_columns(
        city="name", region="region", country="country_code"
    )
    wildcard = F.lit(None).cast("string")
    key_variants = [
        F.array(*values)
        for values in product(*((column, wildcard) for column in normalized.values()))
    ]
    city_lookup = cities.select(
        "city_key", F.explode(F.array_distinct(F.array(*key_variants))).alias("way")
    )
    keyed_searches = searches.withColumn(
        "way", F.array(*(f"want_{criterion}" for criterion in normalized))
    )
    return measure_and_join(city_lookup, keyed_searches, "way").drop("way")
