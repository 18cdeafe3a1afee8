"""Test the geometry jobs against brute-force pairwise comparisons using exact arithmetic."""

import math
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest

from placeloom.jobs import geometry
from tests.naive import earth, shapes
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import is_blank, parse_strict_json
from tests.support import (
    assert_same_rows,
    group_by,
    get_physical_plan,
    to_records,
    make_place_row,
    to_tuples,
    write_dataset,
)


def get_places_with_shapes(data) -> list[tuple]:
    return [
        (place, shape)
        for place in data.places
        if (shape := shapes.parse(place.footprint)).members
    ]


@cache
def area_hits(data) -> list[tuple]:
    footprints = get_places_with_shapes(data)
    return [
        (area.area_id, place)
        for area in data.search_areas
        for place, shape in footprints
        if shapes.intersect(shapes.parse(area.wkt), shape)
    ]


def footprint_column(data):
    for row in data.place_feed:
        shape = shapes.parse(
            "POLYGON EMPTY" if is_blank(row.polygon_wkt) else row.polygon_wkt
        )
        if not shape or shape.kind in ("POINT", "LINESTRING"):
            yield row.batch_no, row.id, "wrong_kind" if shape else "ill_formed", *[
                None
            ] * 8
        else:
            counts = (
                len(shape.members),
                len(shape.paths) - len(shape.members),
                len(shape.positions),
            )
            yield row.batch_no, row.id, "ok", shape.kind, *counts, *shape.box


def footprint_audit(data):
    shape_counts = Counter(repr(shape) for _, shape in get_places_with_shapes(data))
    for p, shape in get_places_with_shapes(data):
        yield (
            p.id,
            shapes.covers(shape, p.longitude, p.latitude),
            shapes.is_self_intersecting(shape),
            shape_counts[repr(shape)] - 1,
        )


def polygon_join(data):
    return [(area_id, place.id) for area_id, place in area_hits(data)]


def area_brand_share(data):
    brands = {brand.brand_key: brand for brand in data.brands}
    for area_id, hits in group_by(area_hits(data), lambda hit: hit[0]).items():
        counts = Counter(
            place.brand_key for _, place in hits if place.brand_key in brands
        )
        for key, n in counts.items():
            rank = 1 + sum(other > n for other in counts.values())
            yield area_id, brands[key].brand_id, brands[
                key
            ].name, n, n / counts.total(), rank


@cache
def footprint_overlaps(data):
    def classify_relation(p, q) -> str:
        if p.parent_key == q.place_key or q.parent_key == p.place_key:
            return "parent"
        return (
            "sibling"
            if p.parent_key is not None and p.parent_key == q.parent_key
            else "other"
        )

    return [
        (*sorted([p.id, q.id]), classify_relation(p, q))
        for (p, a), (q, b) in combinations(get_places_with_shapes(data), 2)
        if shapes.intersect(a, b)
    ]


def parent_by_containment(data):
    place_keys = {place.place_key for place in data.places}
    parent_keys = {
        place.parent_key for place in data.places if place.parent_key != place.place_key
    }
    venues = [
        (venue, shape)
        for venue, shape in get_places_with_shapes(data)
        if venue.place_key in parent_keys
    ]
    for place in (place for place in data.places if place.parent_key not in place_keys):
        candidates = [
            ((shape.box[2] - shape.box[0]) * (shape.box[3] - shape.box[1]), venue.id)
            for venue, shape in venues
            if place.place_key not in (venue.place_key, venue.parent_key)
            and shapes.covers(shape, place.longitude, place.latitude)
        ]
        if candidates:
            yield place.id, min(candidates)[1], len(candidates)


SPATIAL_JOIN_JOBS = [
    polygon_join,
    area_brand_share,
    footprint_overlaps,
    parent_by_containment,
]


@pytest.mark.parametrize(
    "brute_force", [footprint_column, footprint_audit, *SPATIAL_JOIN_JOBS]
)
def test_job_matches_brute_force(spark, data, brute_force):
    assert_same_rows(
        getattr(geometry, brute_force.__name__)(spark, data.folder), brute_force(data)
    )


@pytest.mark.parametrize("brute_force", SPATIAL_JOIN_JOBS)
def test_join_without_broadcasts(spark, awkward, without_broadcasts, brute_force):
    assert_same_rows(
        getattr(geometry, brute_force.__name__)(spark, awkward.folder),
        brute_force(awkward),
    )


def test_uses_semi_join_when_only_area_keys_fit_broadcast_threshold(
    spark, medium, with_tight_broadcasts
):
    joined_df = geometry.polygon_join(spark, medium.folder)
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, polygon_join(medium))


def test_polygon_join_handles_crossing_containment_touching_and_holes(spark, tmp_path):
    places = [
        make_place_row(
            1,
            footprint="POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))",
        ),
        make_place_row(
            2,
            footprint="MULTIPOLYGON (((20 0, 22 0, 22 2, 20 0)), ((30 0, 32 0, 32 2, 30 0)))",
        ),
    ]
    cases = {
        "inside the footprint": ((1, 1, 2, 2), "p1"),
        "around the footprint": ((-1, -1, 11, 11), "p1"),
        "crossing without a corner inside": ((-1, 1, 11, 2), "p1"),
        "touching in one corner": ((10, 10, 12, 12), "p1"),
        "inside the hole": ((4.5, 4.5, 5.5, 5.5), None),
        "overlapping boxes only": ((20, 1.5, 20.5, 2), None),
        "on the second member": ((31, 0, 33, 1), "p2"),
    }
    areas = [
        f"POLYGON (({a} {b}, {c} {b}, {c} {d}, {a} {d}, {a} {b}))"
        for (a, b, c, d), _ in cases.values()
    ]
    folder = write_dataset(
        tmp_path, places=places, search_areas=enumerate([*areas, "POLYGON ((0 0", " "])
    ).folder
    expected = [
        (area_id, place_id)
        for area_id, (_, place_id) in enumerate(cases.values())
        if place_id
    ]
    assert_same_rows(
        geometry.polygon_join(spark, folder, str(tmp_path / "out")), expected
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (7, "POLYGON ((0 0")
    ]


def test_point_column(spark, data):
    def get_expected_point(row) -> tuple:
        if earth.is_valid_position(*earth.point(row)):
            return (
                earth.wrap_longitude(row.longitude),
                row.latitude,
                abs(row.longitude) > 180,
                None,
            )
        if None in earth.point(row):
            return None, None, False, "missing"
        return (
            None,
            None,
            False,
            "bad_longitude" if abs(row.latitude) <= 90 else "bad_latitude",
        )

    points_df = geometry.point_column(spark, data.folder)
    assert_same_rows(
        points_df.drop("wkt"),
        [(row.batch_no, row.id, *get_expected_point(row)) for row in data.place_feed],
    )
    for row in to_records(points_df):
        assert (
            row.wkt is None
            if row.error
            else shapes.parse(row.wkt).positions == [(row.x, row.y)]
        )


def test_geojson_column(spark, data):
    wkt_by_source = {("area", area.area_id): area.wkt for area in data.search_areas}
    for place in data.places:
        wkt_by_source["point", place.place_key] = (
            f"POINT ({place.longitude} {place.latitude})"
        )
        wkt_by_source["footprint", place.place_key] = place.footprint
    rows = to_records(geometry.geojson_column(spark, data.folder))
    assert len(rows) == len(wkt_by_source)
    for row in rows:
        shape = shapes.parse(wkt_by_source[row.source, row.source_id])
        geojson = shape and shape.geojson
        expected = (
            (geojson["type"], len(shape.positions), geojson)
            if geojson
            else (None, None, None)
        )
        assert (
            row.geojson_type,
            row.n_positions,
            parse_strict_json(row.geojson),
        ) == expected


def planar_area(shape) -> float:
    """Compute the shoelace area in a local projection true to scale at the first vertex."""
    x0, y0 = shape.positions[0]
    x_scale, y_scale = (
        earth.metres((y0, x0), other) / 1e-4
        for other in ((y0, x0 + 1e-4), (y0 + 1e-4, x0))
    )

    def ring_area(ring) -> float:
        return (
            abs(
                sum(
                    (a - x0) * (d - y0) - (c - x0) * (b - y0)
                    for (a, b), (c, d) in pairwise(ring)
                )
            )
            / 2
        )

    return (
        x_scale
        * y_scale
        * sum(
            ring_area(rings[0]) - sum(map(ring_area, rings[1:]))
            for rings in shape.members
        )
    )


def test_area_and_perimeter_of_small_footprints(spark, medium):
    measures_by_id = {
        row.id: row
        for row in to_records(geometry.footprint_measures(spark, medium.folder))
    }
    for place in medium.places:
        shape, row = shapes.parse(place.footprint), measures_by_id[place.id]
        if shape.filled and shape.members:
            perimeter = sum(earth.metres(a[::-1], b[::-1]) for a, b in shape.edges)
            assert row.perimeter_m == pytest.approx(perimeter, rel=1e-6)
            assert row.area_m2 == pytest.approx(
                planar_area(shape), rel=2e-4, abs=1e-6 * perimeter**2
            )
        else:
            assert (row.area_m2, row.perimeter_m) == (None, None)


def test_area_and_perimeter_of_earth_octant(spark, tmp_path):
    octant = make_place_row(1, footprint="POLYGON ((0 0, 90 0, 90 90, 0 90, 0 0))")
    [row] = to_records(
        geometry.footprint_measures(
            spark, write_dataset(tmp_path, places=[octant]).folder
        )
    )
    assert row.area_m2 == pytest.approx(510_065_621.7e6 / 8, rel=1e-4)
    assert row.perimeter_m == pytest.approx(
        2 * 10_001_965.7 + 40_075_016.7 / 4, rel=1e-4
    )


def test_approx_area_quantiles_are_within_half_a_percentile(spark, data):
    catalog = NaiveCatalog(data)
    top_category_by_id = {
        place.id: catalog.category_path(place)[0] for place in data.places
    }
    measures = to_records(geometry.footprint_measures(spark, data.folder).dropna())
    by_category = group_by(
        (row for row in measures if top_category_by_id[row.id]),
        lambda row: top_category_by_id[row.id],
    )
    estimates = to_records(geometry.approx_footprint_quantiles(spark, data.folder))
    assert {row.top_category: row.n_places for row in estimates} == {
        category: len(rows) for category, rows in by_category.items()
    }
    for row in estimates:
        areas = sorted(place.area_m2 for place in by_category[row.top_category])
        n = row.n_places
        for q, estimate in [(0.5, row.p50_m2), (0.9, row.p90_m2), (0.99, row.p99_m2)]:
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert areas[min_rank - 1] <= estimate <= areas[max_rank - 1]
