"""Run a single search request."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators import filters
from placeloom.operators.links import prefilter_parents, with_parent_id
from placeloom.operators.requests import apply_defaults, parse_requests, with_status
from placeloom.operators.settings import get_search_defaults
from placeloom.operators.views import (
    select_result_columns,
    render_result_documents,
    searchable_places,
)
from placeloom.plans.responses import empty_response, add_json_delimiters
from placeloom.session import run_concurrently
from placeloom.sources.workspace import materialise_with_metrics

_SUMMARY_AGGREGATES = {
    "n_places": "count(*)",
    "first_id": "min(id)",
    "last_id": "max(id)",
}


@dataclass(frozen=True)
class SearchResult:
    """The parsed `criteria`, including their `status`, and the matching places (`found`)."""

    criteria: Row
    found: DataFrame
    n_places: int
    first_id: str | None
    last_id: str | None

    @property
    def rows(self) -> DataFrame:
        """The twelve result columns of each matching place."""
        return select_result_columns(self.found)

    def write_response(self, output_dir: str) -> None:
        """Write the response in parallel, as text files to be concatenated in file name order."""
        self._pieces().write.text(output_dir)

    def response_text(self) -> Iterator[str]:
        """Iterate over the response fragments for streaming. Yields nothing for an invalid request."""
        return (fragment for (fragment,) in self._pieces().toLocalIterator())

    def _pieces(self) -> DataFrame:
        if not self.n_places:
            response = empty_response(F.lit(self.criteria.status)).alias("piece")
            return (
                self.found.sparkSession.range(1, numPartitions=1)
                .select(response)
                .dropna()
            )
        is_first, is_last = (
            F.col("id") == boundary_id for boundary_id in (self.first_id, self.last_id)
        )
        documents_df = render_result_documents(
            select_result_columns(self.found.orderBy("id"))
        )
        return documents_df.select(
            add_json_delimiters("document", is_first, is_last).alias("piece")
        )


def search(catalog: Catalog, request: str | None) -> SearchResult:
    """Find the places that match all criteria of a JSON request.

    The optional keys are `country`, `region`, `city`, `category`, `name`, `latitude`, `longitude`,
    `radius` (metres) and `polygonWKT`. An empty request searches around the configured centre. An
    invalid request does not raise: it returns no rows, and its status gives the reason.
    """
    body_df = catalog.cities.sparkSession.sql(
        "SELECT string(:body) AS body", {"body": request}
    )
    parsed_df = apply_defaults(
        parse_requests(body_df), get_search_defaults(catalog.search_settings)
    )
    criteria, (matched_df, metrics) = run_concurrently(
        body_df.sparkSession,
        lambda: with_status(parsed_df, catalog.cities, catalog.categories).first(),
        lambda: materialise_with_metrics(
            _filter_by_criteria(parsed_df.first(), catalog), **_SUMMARY_AGGREGATES
        ),
    )
    with_parents_df = with_parent_id(
        matched_df, prefilter_parents(matched_df, catalog.places)
    )
    return SearchResult(criteria, with_parents_df, **metrics)


def _filter_by_criteria(criteria: Row, catalog: Catalog) -> DataFrame:
    places_df = catalog.hinted_places
    has_centre = criteria.latitude is not None and criteria.longitude is not None
    if criteria.form == "invalid" or (has_centre and criteria.radius is None):
        return searchable_places(catalog, places_df).limit(0)
    if criteria.name is not None:
        places_df = filters.filter_by_name(places_df, criteria.name)
    if has_centre:
        places_df = filters.filter_within_radius(
            places_df, criteria.latitude, criteria.longitude, criteria.radius
        )
    if criteria.polygon_wkt is not None:
        places_df = filters.filter_intersecting(places_df, criteria.polygon_wkt)
    return filters.filter_by_text(
        searchable_places(catalog, places_df),
        country_code=criteria.country,
        region=criteria.region,
        city=criteria.city,
        top_category=criteria.category,
    )
