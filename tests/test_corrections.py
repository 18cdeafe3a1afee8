"""Test city and category suggestions against a brute-force edit distance search."""

import json

from placeloom.jobs import searches
from tests.naive import search
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import edit_distance, form
from tests.support import assert_same_rows, write_dataset


def count_mismatched_fields(city, request) -> int:
    pairs = [(city.region, request.region), (city.country_code, request.country)]
    return sum(form(actual) != form(requested) for actual, requested in pairs)


def test_suggestions_match_brute_force(spark, data):
    catalog, expected = NaiveCatalog(data), []
    roots = {c.category_key: c for c in data.categories if c.parent_key is None}
    categories = [
        (c.name, c.parent_key is not None, c.category_key, root.category_key, root.name)
        for c in data.categories
        if (root := roots.get(c.category_key) or roots.get(c.parent_key))
    ]
    for request_id, body in {(r.request_id, r.body) for r in data.search_requests}:
        request = search.parse_request(body)
        _, n_cities, n_categories = search.status(request, catalog)
        cities = [
            (
                c.name,
                count_mismatched_fields(c, request),
                c.city_key,
                c.city_key,
                c.name,
            )
            for c in data.cities
        ]
        for criterion, n_matches, candidates in [
            ("city", n_cities, cities),
            ("category", n_categories, categories),
        ]:
            if n_matches == 0:
                text = getattr(request, criterion)
                scored = [
                    (edit_distance(form(text), form(name)), *rest)
                    for name, *rest in candidates
                    if text
                ]
                n_edits, _, _, key, name = min(
                    (r for r in scored if r[0] <= 2), default=[None] * 5
                )
                expected.append((request_id, criterion, text, key, name, n_edits))
    assert_same_rows(searches.request_corrections(spark, data.folder), expected)


def test_ties_are_broken_by_location_category_level_and_key(spark, tmp_path):
    bodies = [
        {"city": "Mesx"},
        {"city": "Mesx", "region": "r2 "},
        {"city": "Mesx", "region": "R2", "country": "XB"},
        {"city": "MESA", "country": "XC"},
        {"region": "nowhere"},
        {"city": "Mxxx", "category": "tyre"},
        {"category": "Bar\U0001f37a"},
    ]
    data = write_dataset(
        tmp_path,
        cities=[
            (1, "Mesa", "R1", "XA"),
            (2, "Mesa", "R2", "XA"),
            (3, "Mese", "R2", "XB"),
        ],
        categories=[
            (1, "Bars", 5),
            (2, "Tyres", 5),
            (3, "Tyre", 404),
            (5, "Auto"),
            (9, "Bark"),
        ],
        search_requests=[
            {"request_id": i, "body": json.dumps(b)} for i, b in enumerate(bodies)
        ],
    )
    assert_same_rows(
        searches.request_corrections(spark, data.folder),
        [
            (0, "city", "Mesx", 1, "Mesa", 1),
            (1, "city", "Mesx", 2, "Mesa", 1),
            (2, "city", "Mesx", 3, "Mese", 1),
            (3, "city", "MESA", 1, "Mesa", 0),
            (4, "city", None, None, None, None),
            (5, "city", "Mxxx", None, None, None),
            (5, "category", "tyre", 5, "Auto", 1),
            (6, "category", "Bar\U0001f37a", 9, "Bark", 1),
        ],
    )
