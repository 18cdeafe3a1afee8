"""Test report and streaming jobs against hand-computed results on a tiny catalog."""

from datetime import UTC, datetime, timedelta

import pytest

from placeloom.jobs import import_steps, reports, searches, streams
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    run_jobs_concurrently,
    make_place_row,
    write_dataset,
)

TRIANGLE_WKT = "POLYGON ((0 0, 1 0, 1 1, 0 0))"


def minute(n: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=n)


TABLES = {
    "cities": [(1, "Alder", "R1", "XA"), (2, "Birch", "r1 ", "XA")],
    "categories": [(1, "Auto"), (2, "Tires", 1), (3, "Lost", 404)],
    "brands": [(1, "B1", "Acme"), (2, "B2", "Acme")],
    "tag_names": [(1, 1, "Oil"), (2, 1, "Wax"), (3, 1, " ")],
    "places": [
        make_place_row(
            1,
            brand_key=1,
            category_key=2,
            latitude=0.0,
            longitude=0.0,
            footprint=TRIANGLE_WKT,
        ),
        make_place_row(
            2, brand_key=1, category_key=1, latitude=0.0, longitude=360.0, city_key=2
        ),
        make_place_row(
            3, brand_key=2, category_key=2, latitude=0.0, longitude=0.0, parent_key=1
        ),
        make_place_row(
            4, location_name="", latitude=90.0, longitude=-180.0, parent_key=404
        ),
    ],
    "place_tags": [(1, 1), (1, 2), (1, 3), (2, 1), (3, 2), (404, 1), (404, 2)],
    "place_feed": [
        make_delivery_row("P3 ", 1, parent_id="Mall", brand="Other", brand_id="b2"),
        make_delivery_row("a", 1, parent_id="mall"),
        make_delivery_row("a", 1, parent_id="mall"),
        make_delivery_row("b", 1, parent_id="gone", latitude=91.0, city=None),
        make_delivery_row("mall", 2),
        make_delivery_row("A", 2, parent_id="MALL"),
        make_delivery_row(
            "p3",
            2,
            location_name="PLACE 3",
            brand="Acme",
            brand_id="B2",
            top_category="auto",
        ),
    ],
    "search_requests": [
        (1, 7, minute(0), minute(0)),
        (2, 7, minute(60), minute(60)),
        (2, 7, minute(60), minute(60)),
        (3, 7, None, minute(90.5)),
        (4, 7, minute(30), minute(900)),
        (5, None, minute(0), minute(0)),
    ],
}

EXPECTED = {
    import_steps.key_conflicts: [
        (1, "place", "p3", 2, 2, True),
        (1, "place", "a", 2, 1, False),
        (1, "brand", "b2", 2, 2, True),
        (2, "place", "p3", 2, 2, True),
        (2, "brand", "b2", 2, 1, True),
    ],
    import_steps.orphan_parents: [("mall", 1, 2, 2), ("gone", 1, 1, None)],
    import_steps.parent_link: [
        ("p3", "mall", "p1", 1, True),
        ("a", "mall", None, 2, True),
    ],
    searches.category_expand: [
        ("", 1, "Auto", None, 1),
        ("", 2, "Auto", "Tires", 2),
        ("auto", 1, "Auto", None, 1),
        ("auto", 2, "Auto", "Tires", 2),
    ],
    reports.feed_drift: [("p3", "sub_category", 2, "Tires", None)],
    reports.place_history: [
        ("p3", 1, 1, 2, "Place P3 ", "b2", None, None, "Mall", None),
        ("p3", 2, 2, None, "PLACE 3", "B2", "auto", None, None, None),
        ("a", 1, 1, None, "Place a", None, None, None, "mall", None),
        ("mall", 1, 2, None, "Place mall", None, None, None, None, None),
    ],
    reports.catalog_integrity: [
        ("places.parent_key", 404, 1, 4),
        ("categories.parent_key", 404, 1, 3),
        ("place_tags.place_key", 404, 2, 404),
    ],
    reports.geography_rollup: [
        ("city", "xa", "r1", "alder", 3, 1, 1, 0, 1, 2),
        ("city", "xa", "r1", "birch", 1, 0, 0, 0, 0, 1),
        ("region", "xa", "r1", "", 4, 1, 1, 0, 1, 2),
        ("country", "xa", "", "", 4, 1, 1, 0, 1, 2),
        ("all", "", "", "", 4, 1, 1, 0, 1, 2),
    ],
    reports.top_brands_by_region: [
        ("xa", "r1", "Auto", 1, "B1", "Acme", 2, 2, 2 / 3),
        ("xa", "r1", "Auto", 2, "B2", "Acme", 1, 1, 1 / 3),
    ],
    reports.tag_pairs: [(1, "Oil", "Wax", 1, 2, 2, 0.75)],
    reports.density_tiles: [
        *((zoom, 2 ** (zoom - 1), 2 ** (zoom - 1), 3, 3, 2) for zoom in (4, 8, 12, 16)),
        *((zoom, 0, 0, 1, 0, 0) for zoom in (4, 8, 12, 16)),
    ],
    streams.stream_search_sessions: [
        (7, minute(0), minute(60), 3),
        (7, minute(90.5), minute(90.5), 1),
    ],
    streams.stream_feed_quality: [
        (1, "xa", 4, 1, 1, 0, 0, 1, 0, True),
        (2, "xa", 3, 0, 0, 0, 0, 0, 0, False),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.fixture(scope="module")
def outcomes(spark, tiny):
    return run_jobs_concurrently(spark, EXPECTED, tiny)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(outcomes, job):
    assert_same_rows(outcomes[job].result(), EXPECTED[job])


def test_feed_profile_computes_column_statistics(spark, tmp_path):
    feed = [
        make_delivery_row("a", region=region)
        for region in ("R1", "r1  ", "  ", None, "Régio")
    ]
    profile_df = reports.feed_profile(
        spark, write_dataset(tmp_path, place_feed=feed).folder
    )
    assert_same_rows(
        profile_df.where("column_name IN ('region', 'brand')"),
        [(1, "region", 5, 1, 1, 4, 3, 5, 1), (1, "brand", 5, 5, 0, 0, 0, None, 0)],
    )
