"""Tests comparing the proximity jobs with brute-force, all-pairs reference implementations."""

from collections import Counter
from functools import cache
from itertools import product
from math import isnan

import pytest

from placeloom.analytics.duplicates import find_duplicate_pairs
from placeloom.jobs import proximity
from placeloom.operators.similar_names import MatchThresholds
from placeloom.sources.tables import read_table
from tests.naive.catalog import NaiveCatalog
from tests.naive.earth import metres, point, is_valid_position, is_within_radius
from tests.naive.text import is_blank, edit_distance, form
from tests.support import assert_same_rows, group_by, to_records, run_jobs_concurrently

DISTANCE_TOLERANCE = 1e-5


def distance_between(a, b) -> float:
    return metres(point(a), point(b))


def filter_within_radius(centre, places, radius_m: float) -> list:
    return [
        place
        for place in places
        if is_within_radius(point(centre), point(place), radius_m)
    ]


def get_named_places(data) -> list:
    return [place for place in data.places if not is_blank(place.location_name)]


def effective_radius(centre) -> float:
    return centre.radius_m if centre.radius_m > 0 else 200.0


@cache
def surroundings(data) -> list[tuple]:
    centres = [
        c
        for c in data.search_centres
        if is_valid_position(*point(c)) and c.radius_m is not None
    ]
    return [
        (c, filter_within_radius(c, data.places, effective_radius(c)))
        for c in centres
        if not isnan(c.radius_m)
    ]


def connected_components(adjacency: dict) -> dict:
    component_by_node = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += adjacency[node]
    return component_by_node


def radius_join(data):
    return [
        (c.centre_id, p.id, distance_between(c, p))
        for c, places in surroundings(data)
        for p in places
    ]


def tag_search(data):
    root_keys = {
        c.category_key
        for c in data.categories
        if (form(c.name), c.parent_key) == ("food and drink", None)
    }
    tag_names = {
        tag.tag_key: form(tag.name)
        for tag in data.tag_names
        if tag.top_category_key in root_keys
    }
    place_tags = {
        (pair.place_key, tag_names.get(pair.tag_key)) for pair in data.place_tags
    }
    return [
        (c.centre_id, p.id, p.location_name, distance_between(c, p))
        for c, places in surroundings(data)
        for p in places
        if {(p.place_key, "espresso"), (p.place_key, "pastry")} <= place_tags
    ]


def nearest_places(data):
    rows = []
    for centre in (c for c in data.search_centres if is_valid_position(*point(c))):
        candidate_lists = (
            filter_within_radius(centre, get_named_places(data), radius_m)
            for radius_m in (2e3, 5e4)
        )
        candidates = next(
            (places for places in candidate_lists if len(places) >= 5),
            get_named_places(data),
        )
        nearest = sorted((distance_between(centre, p), p.id) for p in candidates)[:5]
        rows += [
            (centre.centre_id, rank, place_id, d)
            for rank, (d, place_id) in enumerate(nearest, 1)
        ]
    return rows


def catchment_category_mix(data):
    catalog, rows = NaiveCatalog(data), []
    for centre, places in surroundings(data):
        by_category = group_by(places, lambda place: catalog.category_path(place)[0])
        by_category.pop(None, None)
        for top_category, category_places in by_category.items():
            share = len(category_places) / sum(map(len, by_category.values()))
            brands = {place.brand_key for place in category_places} - {None}
            rows.append(
                (
                    centre.centre_id,
                    top_category,
                    len(category_places),
                    len(brands),
                    share,
                    min(distance_between(centre, p) for p in category_places),
                )
            )
    return rows


def site_selection(data):
    catchments = {
        centre.centre_id: {p.id for p in places}
        for centre, places in surroundings(data)
    }
    covered, rows = set(), []
    while len(rows) < 10 and any(places - covered for places in catchments.values()):
        best = min(
            catchments, key=lambda centre: (-len(catchments[centre] - covered), centre)
        )
        rows.append(
            (
                len(rows) + 1,
                best,
                len(catchments[best]),
                len(catchments[best] - covered),
                len(covered | catchments[best]),
            )
        )
        covered |= catchments[best]
    return rows


def nearest_competitor(data):
    outlets = [p for p in data.places if None not in (p.brand_key, p.category_key)]
    rows = []
    for p in outlets:
        candidates = [
            q
            for q in outlets
            if q.category_key == p.category_key and q.brand_key != p.brand_key
        ]
        competitors = [
            (distance_between(p, q), q.id)
            for q in filter_within_radius(p, candidates, 2000)
        ]
        rows.append(
            (p.id, len(competitors), *reversed(min(competitors, default=(None, None))))
        )
    return rows


def category_colocation(data):
    catalog = NaiveCatalog(data)
    by_category = group_by(data.places, lambda place: catalog.category_path(place)[0])
    by_category.pop(None, None)
    rows = []
    for a, b in product(by_category, by_category):
        counts = [
            len(filter_within_radius(place, by_category[b], 200)) - (a == b)
            for place in by_category[a]
        ]
        n_colocated = sum(map(bool, counts))
        rows.append(
            (a, b, len(counts), n_colocated, n_colocated / len(counts), sum(counts))
        )
    return rows


def commercial_districts(data):
    places = get_named_places(data)
    neighbours = {
        p.id: [q.id for q in filter_within_radius(p, places, 100)] for p in places
    }
    core_neighbours = {
        p: [q for q in nearby if len(neighbours[q]) >= 8]
        for p, nearby in neighbours.items()
    }
    district_by_core = connected_components(
        {p: cores for p, cores in core_neighbours.items() if len(neighbours[p]) >= 8}
    )
    return [
        (
            p,
            "core" if p in district_by_core else "border" if cores else "noise",
            min(map(district_by_core.get, cores), default=None),
            len(neighbours[p]),
        )
        for p, cores in core_neighbours.items()
    ]


def misplaced_places(data):
    def lower_median(values):
        return sorted(values)[(len(values) - 1) // 2]

    rows = []
    for city_key, places in group_by(data.places, lambda place: place.city_key).items():
        city_centre = lower_median([p.latitude for p in places]), lower_median(
            [p.longitude for p in places]
        )
        distances = {p.id: metres(city_centre, point(p)) for p in places}
        median_distance = lower_median(distances.values())
        rows += [
            (p, city_key, d, median_distance)
            for p, d in distances.items()
            if d > max(20_000, 10 * median_distance)
        ]
    return rows


@cache
def duplicate_listings(data):
    places = get_named_places(data)
    pairs = [
        (
            p.id,
            q.id,
            edit_distance(form(p.location_name), form(q.location_name)),
            distance_between(p, q),
        )
        for p in places
        for q in filter_within_radius(p, places, 50)
        if p.id < q.id
    ]
    return [pair for pair in pairs if pair[2] <= 2]


def duplicate_groups(data):
    adjacency = {}
    for a, b, *_ in duplicate_listings(data):
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    survivors = connected_components(adjacency)
    group_sizes = Counter(survivors.values())
    return [
        (place, survivor, group_sizes[survivor])
        for place, survivor in survivors.items()
    ]


BRUTE_FORCE_REFERENCES = {
    proximity.radius_join: radius_join,
    proximity.tag_search: tag_search,
    proximity.nearest_places: nearest_places,
    proximity.catchment_category_mix: catchment_category_mix,
    proximity.site_selection: site_selection,
    proximity.nearest_competitor: nearest_competitor,
    proximity.category_colocation: category_colocation,
    proximity.commercial_districts: commercial_districts,
    proximity.misplaced_places: misplaced_places,
    proximity.duplicate_listings: duplicate_listings,
    proximity.duplicate_groups: duplicate_groups,
}


@pytest.fixture(scope="session")
def outcomes(spark, data):
    return run_jobs_concurrently(spark, BRUTE_FORCE_REFERENCES, data)


@pytest.mark.parametrize("job", BRUTE_FORCE_REFERENCES)
def test_job_matches_brute_force(outcomes, data, job):
    assert_same_rows(
        outcomes[job].result(), BRUTE_FORCE_REFERENCES[job](data), DISTANCE_TOLERANCE
    )


def test_jobs_match_brute_force_without_broadcasts(spark, awkward, without_broadcasts):
    for job, future in run_jobs_concurrently(
        spark, BRUTE_FORCE_REFERENCES, awkward
    ).items():
        assert_same_rows(
            future.result(), BRUTE_FORCE_REFERENCES[job](awkward), DISTANCE_TOLERANCE
        )


def test_blocking_on_shortened_names_finds_all_duplicate_pairs(spark, data):
    pairs = find_duplicate_pairs(
        read_table(spark, data.folder, "places"), MatchThresholds(crowded_names=0)
    )
    assert_same_rows(pairs, duplicate_listings(data), DISTANCE_TOLERANCE)


def test_approx_counts_are_within_ten_percent_radius_tolerance(spark, data):
    estimates = {
        row.centre_id: row
        for row in to_records(proximity.approx_radius_counts(spark, data.folder))
    }
    assert len(estimates) == len(surroundings(data))
    for centre, _ in surroundings(data):
        estimate = estimates[centre.centre_id]
        lower_bound, upper_bound = (
            len(
                filter_within_radius(
                    centre, data.places, factor * effective_radius(centre)
                )
            )
            for factor in (0.9, 1.1)
        )
        assert estimate.radius_m == effective_radius(centre)
        assert lower_bound <= estimate.n_estimate <= upper_bound
