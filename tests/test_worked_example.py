"""Import five places into a new catalog and check search results against hand-computed values."""

import json

import pytest

from placeloom import CatalogStore, import_deliveries, respond_to_all
from placeloom.operators.settings import FACTORY_DEFAULTS
from tests.support import make_delivery_row, make_df, to_records

CENTRE = {
    "latitude": FACTORY_DEFAULTS.latitude,
    "longitude": FACTORY_DEFAULTS.longitude,
}

# These are 199.6 m and 200.3 m from CENTRE on the ellipsoid. A spherical model reverses the order.
NORTH_POINT = {**CENTRE, "latitude": CENTRE["latitude"] + 0.0018}
EAST_POINT = {**CENTRE, "longitude": CENTRE["longitude"] + 0.002155}

WORKSHOP_POINT = {"latitude": 33.475, "longitude": -112.221}
YARD_WKT = (
    "POLYGON ((-112.222 33.474, -112.22 33.474, -112.221 33.476, -112.222 33.474))"
)
MULTIPOLYGON_WKT = (
    "MULTIPOLYGON (((20 0, 22 0, 22 2, 20 0)), ((30 0, 32 0, 32 2, 30 0)))"
)

AUTO = {"top_category": "Auto"}
FOOD = {"top_category": "Food", "parent_id": "m"}
DELIVERY_ROWS = [
    make_delivery_row(
        "a",
        **AUTO,
        **WORKSHOP_POINT,
        sub_category="Tires",
        category_tags="Oil",
        polygon_wkt=YARD_WKT
    ),
    make_delivery_row(
        "b",
        **AUTO,
        **NORTH_POINT,
        parent_id="a",
        category_tags="Oil, Brakes,,Brakes,Oil"
    ),
    make_delivery_row(
        "c", **FOOD, **EAST_POINT, sub_category="Cafe", category_tags="Oil"
    ),
    make_delivery_row(
        "d",
        **FOOD,
        **CENTRE,
        sub_category="Food",
        city="ALDER ",
        polygon_wkt=MULTIPOLYGON_WKT
    ),
    make_delivery_row("e", **CENTRE, city="Birch"),
]

ALDER_CRITERIA = {"country": "XA", "region": "R1", "city": "Alder"}
SEARCH_CASES = [
    (
        {
            **ALDER_CRITERIA,
            **WORKSHOP_POINT,
            "name": "Place a",
            "radius": "1000",
            "polygonWKT": YARD_WKT,
        },
        "a",
    ),
    ({}, "bd"),
    ({"unknown": 1}, "abcd"),
    (CENTRE, ""),
    ({**CENTRE, "radius": -5}, "bd"),
    ({**CENTRE, "radius": ""}, "bd"),
    ({**CENTRE, "radius": "201"}, "bcd"),
    ({"latitude": 0, "radius": 1}, "abcd"),
    ({"polygonWKT": "POINT (32 1)"}, "d"),
    ({"category": "auto"}, "ab"),
    ({"category": "Tires"}, "no_categories"),
    ({"city": "Nowhere", "category": "Nope"}, "no_cities"),
    ({"city": "Birch"}, ""),
    ({"latitude": 91, "longitude": 0}, "invalid_request"),
]


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    store = CatalogStore(spark, str(tmp_path_factory.mktemp("catalog")))
    import_deliveries(make_df(spark, "place_feed", DELIVERY_ROWS), store)
    return store.catalog()


def test_normalised_table_row_counts(catalog):
    expected_counts = {
        "places": 6,
        "cities": 2,
        "categories": 5,
        "tag_names": 5,
        "place_tags": 6,
    }
    assert {
        table: catalog.table(table).count() for table in expected_counts
    } == expected_counts


def test_search_responses_match_expected_results(spark, catalog):
    def summarise_response(response) -> str:
        if response.status != "ok":
            return response.status
        return "".join(place["id"] for place in json.loads(response.response)["data"])

    bodies = [json.dumps(request) for request, _ in SEARCH_CASES]
    requests_df = make_df(spark, "request_id bigint, body string", enumerate(bodies))
    responses = to_records(respond_to_all(requests_df, catalog).orderBy("request_id"))
    assert list(map(summarise_response, responses)) == [
        expected for _, expected in SEARCH_CASES
    ]
