"""Tests for footprint simplification and repair."""

import math
import random
from itertools import pairwise

import pyarrow as pa

from placeloom.jobs import geometry
from placeloom.operators.repair import repair_footprints
from tests.naive import shapes
from tests.naive.catalog import reasons
from tests.support import (
    make_delivery_row,
    make_df,
    to_records,
    make_place_row,
    write_dataset,
)

TOLERANCE = 0.00005


def point_segment_distance(p, a, b) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = (
        ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy) if a != b else 0
    )
    fraction = min(1, max(0, fraction))
    return math.dist(p, (a[0] + fraction * dx, a[1] + fraction * dy))


def douglas_peucker_count(path) -> int:
    max_distance, split_index = max(
        (
            (point_segment_distance(p, path[0], path[-1]), i)
            for i, p in enumerate(path[1:-1], 1)
        ),
        default=(0, 0),
    )
    if max_distance <= TOLERANCE:
        return 2
    return (
        douglas_peucker_count(path[: split_index + 1])
        + douglas_peucker_count(path[split_index:])
        - 1
    )


def is_faithful(thin, ring) -> bool:
    """Return whether `thin` is a subsequence of `ring` that drops only vertices within tolerance."""
    matched_indices = {0} if thin[0] == ring[0] else set()
    for a, b in pairwise(thin):
        matched_indices = {
            j
            for i in matched_indices
            for j in range(i + 1, len(ring))
            if ring[j] == b
            and all(
                point_segment_distance(p, a, b) <= TOLERANCE for p in ring[i + 1 : j]
            )
        }
    return len(thin) >= 4 and len(ring) - 1 in matched_indices


def check_simplified(spark, data):
    polygons = {
        p.id: s
        for p in data.places
        if (s := shapes.parse(p.footprint)).filled and s.members
    }
    rows = to_records(geometry.footprint_simplify(spark, data.folder))
    assert sorted(row.id for row in rows) == sorted(polygons)
    for row in rows:
        before = polygons[row.id]
        after = shapes.parse(row.wkt)
        assert (after.kind, list(map(len, after.members))) == (
            before.kind,
            list(map(len, before.members)),
        )
        assert (row.n_before, row.n_after) == (
            len(before.positions),
            len(after.positions),
        )
        assert all(map(is_faithful, after.paths, before.paths))
    reference_vertex_count = sum(
        max(4, douglas_peucker_count(ring))
        for shape in polygons.values()
        for ring in shape.paths
    )
    assert sum(row.n_after for row in rows) <= 1.1 * reference_vertex_count
    assert len({(repr(polygons[row.id]), row.wkt) for row in rows}) == len(
        set(map(repr, polygons.values()))
    )


def test_simplifies_footprints(spark, data):
    check_simplified(spark, data)


def test_simplifies_tiny_degenerate_and_detailed_rings(spark, tmp_path):
    def make_circle_wkt(radius: float, n_vertices: int) -> str:
        angles = [
            math.tau * (i % n_vertices) / n_vertices for i in range(n_vertices + 1)
        ]
        positions = (
            f"{radius * math.cos(angle)} {radius * math.sin(angle)}" for angle in angles
        )
        return f"POLYGON (({', '.join(positions)}))"

    footprints = [
        make_circle_wkt(0, 9),
        make_circle_wkt(1e-6, 3),
        make_circle_wkt(1e-5, 50),
        make_circle_wkt(0.01, 3000),
    ]
    check_simplified(
        spark,
        write_dataset(
            tmp_path,
            places=[make_place_row(i, footprint=f) for i, f in enumerate(footprints)],
        ),
    )


def test_repair_handles_each_defect_type(spark):
    # The defects in these geometries are synthetic.
    triangle = "POLYGON ((0 0, 4 0, 4 4, 0 0))"
    cases = {
        "POLYGON ((0 0, 4 0, 4 4))": ("open_ring", triangle),
        "POLYGON ((0 0, 4 0, 4 4, 0 3.": ("cut_off", triangle),
        "polygon ((0 0, 4 0, east north, 4 4, 0 0))": ("bad_position", triangle),
        "POLYGON (0 0, 4 0, 4 4, 0 0)": ("bad_brackets", triangle),
        "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)), ((7 7, 8": ("cut_off", triangle),
        "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))": (
            "self_crossing",
            "MULTIPOLYGON (((2 2, 4 4, 4 0, 2 2)), ((0 0, 2 2, 0 4, 0 0)))",
        ),
        "POLYGON ((0 0, 1 1, 0 0))": ("open_ring", None),
        "POLYGON ((": ("cut_off", None),
        "POINT (1 2)": ("not_a_polygon", None),
    }
    rows = [
        make_delivery_row("a", polygon_wkt=wkt)
        for wkt in [*cases, triangle, "POLYGON EMPTY", None]
    ]
    repaired = to_records(repair_footprints(make_df(spark, "place_feed", rows)))
    assert sorted(row.damaged_wkt for row in repaired) == sorted(cases)
    for row in repaired:
        defect, expected_wkt = cases[row.damaged_wkt]
        assert (row.defect, row.is_repaired, row.reasons) == (
            defect,
            bool(expected_wkt),
            None if expected_wkt else "bad_footprint",
        )
        assert shapes.parse(row.polygon_wkt) == shapes.parse(
            expected_wkt or row.damaged_wkt
        )


def test_only_self_intersecting_rings_reach_python_udf(spark, monkeypatch):
    def fail_on_non_null(geometries: pa.Array) -> pa.Array:
        if geometries.null_count < len(geometries):
            raise ValueError("a simple ring was handed to Python")
        return geometries

    monkeypatch.setattr("placeloom.operators.repair._untangle_all", fail_on_non_null)
    df = make_df(
        spark,
        "place_feed",
        [make_delivery_row("a", polygon_wkt="POLYGON ((0 0, 4 0, 4 4))")],
    )
    assert repair_footprints(df).first().is_repaired


def test_repairs_are_valid_and_self_intersection_repair_preserves_coverage(spark, data):
    rng = random.Random(1)
    rows = to_records(geometry.footprint_repair(spark, data.folder))
    n_rejected = sum("bad_footprint" in reasons(row) for row in data.place_feed)
    assert sum(row.defect != "self_crossing" for row in rows) == n_rejected
    for row in (row for row in rows if row.repaired_wkt):
        repaired = shapes.parse(row.repaired_wkt)
        assert repaired.filled and not shapes.is_self_intersecting(repaired)
        if row.defect == "self_crossing":
            original = shapes.parse(row.damaged_wkt)
            for _ in range(10):
                sample_point = rng.uniform(*original.box[::2]), rng.uniform(
                    *original.box[1::2]
                )
                assert shapes.covers(repaired, *sample_point) == shapes.covers(
                    original, *sample_point
                )
    self_intersecting_rows = [row for row in rows if row.defect == "self_crossing"]
    assert sum(bool(row.repaired_wkt) for row in self_intersecting_rows) >= 0.9 * len(
        self_intersecting_rows
    )
