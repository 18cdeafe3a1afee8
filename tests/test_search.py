"""Tests comparing request parsing, searches and responses with a brute-force reference search."""

import json
from types import SimpleNamespace

import pytest

from placeloom import Catalog, respond_in_parts, search
from placeloom.jobs import searches
from placeloom.sources.tables import read_table
from tests.naive import earth, shapes
from tests.naive import search as naive
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import parse_strict_json
from tests.support import assert_same_rows, group_by, to_records, to_tuples


def parse_results_by_id(df) -> dict:
    return {
        row.id: {
            **vars(row),
            "point": json.loads(row.point),
            "polygon": parse_strict_json(row.polygon),
        }
        for row in to_records(df)
    }


def expected_pairs(data) -> list[tuple]:
    columns = [
        "id",
        "parent_id",
        "city_name",
        "category",
        "sub_category",
        "location_name",
    ]
    return [
        (r.request_id, *map(p.result.get, columns))
        for r in naive.answers(data)
        for p in r.found
    ]


def check_response(response, status: str, expected_places: list) -> None:
    ids = [place.id for place in expected_places] or [None]
    assert (response.status, response.n_places) == (status, len(expected_places))
    assert (response.first_id, response.last_id) == (ids[0], ids[-1])
    if status == "ok":
        assert parse_strict_json(response.response) == {
            "data": list(map(naive.document, expected_places))
        }
    else:
        assert response.response == {
            "no_cities": '{"error": "No cities found. Please refine input criteria."}',
            "no_categories": '{"error": "No Categories found. Please refine input criteria."}',
        }.get(status)


def assemble_responses(parts, key: str) -> list:
    """Concatenate the `response_part` values into one complete response per key."""
    responses = []
    for group in group_by(to_records(parts), lambda part: getattr(part, key)).values():
        fragments = [
            part.response_part for part in sorted(group, key=lambda part: part.from_id)
        ]
        response_text = None if fragments == [None] else "".join(fragments)
        responses.append(SimpleNamespace(**vars(group[0]), response=response_text))
    return responses


def read_text_output(folder) -> str:
    return "".join(file.read_text() for file in sorted(folder.glob("part-*")))


def test_request_parsing(spark, data):
    expected = [
        (r.request_id, *vars(naive.parse_request(r.body)).values())
        for r in naive.answers(data)
    ]
    assert_same_rows(searches.request_parse(spark, data.folder), expected)


def test_request_defaults(spark, data):
    catalog = NaiveCatalog(data)
    criteria_by_request = {
        r.request_id: naive.apply_defaults(naive.parse_request(r.body), catalog)
        for r in data.search_requests
    }
    expected = [
        (
            request_id,
            c.latitude,
            c.longitude,
            c.radius,
            None not in earth.point(c),
            c.defaulted,
        )
        for request_id, c in criteria_by_request.items()
        if c.form != "invalid"
    ]
    assert_same_rows(searches.request_defaults(spark, data.folder), expected)


def test_request_status(spark, data):
    catalog = NaiveCatalog(data)
    expected = [
        (r.request_id, *naive.status(naive.parse_request(r.body), catalog))
        for r in naive.answers(data)
    ]
    assert_same_rows(searches.request_status(spark, data.folder), expected)


def test_poi_view_rows(spark, data):
    expected = {
        place.id: place.result
        for place in naive.get_searchable_places(NaiveCatalog(data))
    }
    assert parse_results_by_id(searches.poi_view(spark, data.folder)) == expected


def test_batch_search_quarantines_invalid_requests(spark, data, tmp_path):
    assert_same_rows(
        searches.batch_search(spark, data.folder, str(tmp_path / "out")),
        expected_pairs(data),
    )
    invalid_requests = [
        (r.request_id, r.body)
        for r in naive.answers(data)
        if r.status == "invalid_request"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), invalid_requests)


def test_batch_search_without_broadcasts(spark, data, without_broadcasts):
    assert_same_rows(searches.batch_search(spark, data.folder), expected_pairs(data))


def test_search_responses(spark, data):
    responses = group_by(
        to_records(searches.search_responses(spark, data.folder)),
        lambda r: r.request_id,
    )
    assert len(responses) == len(naive.answers(data))
    for request in naive.answers(data):
        [response] = responses[request.request_id]
        check_response(response, request.status, request.found)


def test_equivalent_requests_share_one_response(spark, awkward):
    requests = {request.request_id: request for request in naive.answers(awkward)}
    responses = assemble_responses(
        searches.response_envelope(spark, awkward.folder), "first_request_id"
    )
    assert sum(response.n_requests for response in responses) == len(requests)
    assert len(responses) < len({request.body for request in requests.values()})
    for response in responses:
        request = requests[response.first_request_id]
        check_response(response, request.status, request.found)


def test_parts_respect_row_limit_and_concatenate_to_full_response(
    spark, awkward, without_broadcasts
):
    requests_df = read_table(spark, awkward.folder, "search_requests")
    parts = respond_in_parts(
        requests_df, Catalog.from_folder(spark, awkward.folder), part_rows=5
    ).toArrow()
    assert (
        max((part.response_part or "").count('{"id":') for part in to_records(parts))
        == 5
    )
    responses = {
        response.request_id: response
        for response in assemble_responses(parts, "request_id")
    }
    assert len(responses) == len(naive.answers(awkward))
    for request in naive.answers(awkward):
        check_response(responses[request.request_id], request.status, request.found)


def test_unfiltered_search_spreads_output_across_tasks(
    spark, medium, many_small_tasks, tmp_path
):
    searches.poi_search(spark, medium.folder, str(tmp_path / "out"), request="{ }")
    file_sizes = [file.stat().st_size for file in (tmp_path / "out").glob("part-*")]
    assert max(file_sizes) < sum(file_sizes) / 4
    catalog = NaiveCatalog(medium)
    expected_places = naive.find("{ }", catalog, naive.get_searchable_places(catalog))
    assert parse_strict_json(read_text_output(tmp_path / "out")) == {
        "data": list(map(naive.document, expected_places))
    }


def test_pages_respect_page_size_and_cover_all_results(spark, awkward):
    pages_by_request = group_by(
        to_records(searches.response_pages(spark, awkward.folder, page_size=7)),
        lambda p: p.request_id,
    )
    for request in naive.answers(awkward):
        pages = sorted(
            pages_by_request[request.request_id], key=lambda page: page.page_no
        )
        assert [(page.page_no, page.n_pages) for page in pages] == [
            (n + 1, len(pages)) for n in range(len(pages))
        ]
        assert all(0 < page.n_places <= 7 for page in pages)
        documents = [
            document
            for page in pages
            for document in parse_strict_json(page.response)["data"]
        ]
        assert documents == list(map(naive.document, request.found))


@pytest.mark.parametrize(
    ("job", "body"),
    [(searches.poi_search, searches.EXAMPLE_REQUEST), (searches.default_search, None)],
)
def test_single_search_jobs(spark, data, tmp_path, job, body):
    catalog = NaiveCatalog(data)
    expected_places = naive.find(body, catalog, naive.get_searchable_places(catalog))
    assert parse_results_by_id(job(spark, data.folder, str(tmp_path / "out"))) == {
        p.id: p.result for p in expected_places
    }
    assert parse_strict_json(read_text_output(tmp_path / "out")) == {
        "data": list(map(naive.document, expected_places))
    }


def test_single_search_matches_batch_reference_for_each_request_type(spark, awkward):
    def classify_request(request) -> tuple:
        criteria = naive.parse_request(request.body)
        radius_type = None not in earth.point(criteria) and (
            criteria.radius is None,
            (criteria.radius or 0) > 1e6,
        )
        return (
            (request.status, radius_type, bool(criteria.polygon_wkt))
            if request.status == "ok"
            else (request.status,)
        )

    catalog = Catalog.from_folder(spark, awkward.folder)
    for requests in group_by(naive.answers(awkward), classify_request).values():
        request = max(requests, key=lambda request: len(request.found))
        result = search(catalog, request.body)
        text = "".join(result.response_text()) or None
        response = SimpleNamespace(
            **vars(result), status=result.criteria.status, response=text
        )
        check_response(response, request.status, request.found)


def test_search_result_exposes_resolved_criteria(spark, awkward):
    criteria = search(
        Catalog.from_folder(spark, awkward.folder), '{"city":"Île","radius":"-3"}'
    ).criteria
    assert (criteria.city, criteria.radius, criteria.defaulted, criteria.n_cities) == (
        "Île",
        200,
        "radius",
        1,
    )


@pytest.mark.parametrize(
    ("centre", "radius_m"),
    [
        ((33.48838968274543, -112.07406594551456), 1000.0),
        ((33.4886, 247.9262), 120.0),
        ((-40.5, -180.0), 150.0),
        ((89.9999, 77.0), 90.0),
        ((20.0, -100.0), 2.5e6),
        ((-10.0, 30.0), 1.7e7),
    ],
)
def test_radius_search(spark, data, centre, radius_m):
    expected = [
        (p.id, p.location_name, earth.metres(centre, earth.point(p)))
        for p in data.places
        if earth.is_within_radius(centre, earth.point(p), radius_m)
    ]
    assert_same_rows(
        searches.radius_search(spark, data.folder, *centre, radius_m), expected, 1e-5
    )


@pytest.mark.parametrize(
    "area",
    [searches.EXAMPLE_AREA, "LINESTRING (-113 33, -111 34)", "POINT EMPTY", "no"],
)
def test_polygon_search(spark, data, area):
    expected = [
        p.id
        for p in data.places
        if shapes.intersect(shapes.parse(area), shapes.parse(p.footprint))
    ]
    assert sorted(
        row[0] for row in to_tuples(searches.polygon_search(spark, data.folder, area))
    ) == sorted(expected)
