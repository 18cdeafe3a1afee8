"""Exact spatial predicates on shapes, treating degrees as planar coordinates.

The predicates use an *outline*, a prepared geometry built once per shape and tested many times:
`struct<filled, xmin, ymin, xmax, ymax, starts, members>`. `starts` holds the first vertex of each
path. Each member is a list of *chunks* of consecutive edges (`run` in the SQL). Each chunk has its
own bounding box, so a predicate can prune most of a detailed shape. A point is a zero-length edge.

The lambdas are written in SQL, which reads better than Python when they nest this deep.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.binding import let
from placeloom.functions.wkt import parse_wkt_sql

_EDGES_PER_CHUNK = 32


def _edge_chunks_sql(path: str) -> str:
    vertices = f"IF(size({path}) = 1, concat({path}, {path}), slice({path}, start, {_EDGES_PER_CHUNK + 1}))"
    chunk = """
        named_struct(
            'xmin', array_min(part.x), 'ymin', array_min(part.y),
            'xmax', array_max(part.x), 'ymax', array_max(part.y),
            'edges', transform(slice(part, 2, size(part) - 1), (p, k) ->
                named_struct('x1', part[k].x, 'y1', part[k].y, 'x2', p.x, 'y2', p.y)))"""
    return f"""
        transform(sequence(1, greatest(size({path}) - 1, 1), {_EDGES_PER_CHUNK}), start ->
            {let("part", vertices, chunk)})"""


def _boxes_intersect_sql(a: str, b: str) -> str:
    return (
        f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax "
        f"AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"
    )


def _edge_overlaps_box_sql(
    edge: str, xmin: str, ymin: str, xmax: str, ymax: str
) -> str:
    return (
        f"least({edge}.x1, {edge}.x2) <= {xmax} AND greatest({edge}.x1, {edge}.x2) >= {xmin} "
        f"AND least({edge}.y1, {edge}.y2) <= {ymax} AND greatest({edge}.y1, {edge}.y2) >= {ymin}"
    )


def _edge_overlaps_chunk_sql(edge: str, chunk: str) -> str:
    return _edge_overlaps_box_sql(
        edge, f"{chunk}.xmin", f"{chunk}.ymin", f"{chunk}.xmax", f"{chunk}.ymax"
    )


def _side(edge: str, x: str, y: str) -> str:
    """Build an orientation test: 1, 0 or -1 for a point left of, on or right of an edge's line."""
    return (
        f"signum(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def _straddles_sql(e: str, f: str) -> str:
    return f"{_side(e, f'{f}.x1', f'{f}.y1')} * {_side(e, f'{f}.x2', f'{f}.y2')} <= 0"


def _edges_intersect_sql(e: str, f: str) -> str:
    """Test if each edge straddles the other's line; the bounding box handles collinear edges."""
    bbox = [
        f"{func}({f}.{axis}1, {f}.{axis}2)"
        for func in ("least", "greatest")
        for axis in "xy"
    ]
    return f"{_straddles_sql(e, f)} AND {_straddles_sql(f, e)} AND {_edge_overlaps_box_sql(e, *bbox)}"


def _point_in_polygon_sql(outline: str, x: str, y: str) -> str:
    """Apply the even-odd rule: an eastward ray crosses a member's rings an odd number of times."""
    ray_crosses_edge = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({_side('e', x, y)} > 0) = (e.y2 > e.y1)"
    )
    return f"""
        {outline}.filled AND {x} >= {outline}.xmin AND exists({outline}.members, member ->
            aggregate(member, false, (odd, run) ->
                IF({y} >= run.ymin AND {y} < run.ymax AND {x} <= run.xmax,
                   aggregate(run.edges, odd, (so_far, e) -> so_far != ({ray_crosses_edge})),
                   odd)))"""


def _outline_sql(shape: str) -> str:
    return f"""
        IF(size({shape}.members) > 0,
           named_struct(
               'filled', endswith({shape}.kind, 'POLYGON'),
               'xmin', {shape}.xmin, 'ymin', {shape}.ymin,
               'xmax', {shape}.xmax, 'ymax', {shape}.ymax,
               'starts', transform(flatten({shape}.members), path -> path[0]),
               'members', transform({shape}.members, member ->
                   flatten(transform(member, path -> {_edge_chunks_sql("path")})))),
           NULL)"""


def _outlines_intersect_sql(a: str, b: str) -> str:
    """Test if either outline contains the start of a path of the other, or their edges intersect."""
    return f"""
        exists({b}.starts, p -> {_point_in_polygon_sql(a, "p.x", "p.y")})
        OR exists({a}.starts, p -> {_point_in_polygon_sql(b, "p.x", "p.y")})
        OR exists({a}.members, runs_a -> exists(runs_a, run_a ->
            {_boxes_intersect_sql("run_a", b)} AND exists({b}.members, runs_b -> exists(runs_b, run_b ->
                {_boxes_intersect_sql("run_a", "run_b")} AND exists(run_a.edges, e ->
                    {_edge_overlaps_chunk_sql("e", "run_b")}
                    AND exists(run_b.edges, f -> {_edges_intersect_sql("e", "f")}))))))"""


def build_outline(shape: str) -> Column:
    """Build a parsed shape's outline. Empty or malformed shapes give null and intersect nothing."""
    return F.expr(_outline_sql(shape))


def boxes_intersect(a: str, b: str) -> Column:
    """True if two bounding boxes intersect. Also accepts shapes and outlines."""
    return F.expr(_boxes_intersect_sql(a, b))


def intersects(area: str, wkt: str, bbox: str) -> Column:
    """True if the outline `area` intersects a shape given as WKT and its `wkt_bbox`.

    A box that touches no edge of the area is entirely inside or outside it, so testing one corner
    is enough. The WKT is therefore only parsed for the few shapes along the area's boundary.
    """
    corner_sides = [
        _side("e", f"{bbox}.x{i}", f"{bbox}.y{j}")
        for i in ("min", "max")
        for j in ("min", "max")
    ]
    is_on_boundary = f"""
        exists({area}.members, runs -> exists(runs, run ->
            {_boxes_intersect_sql("run", bbox)} AND exists(run.edges, e ->
                {_edge_overlaps_chunk_sql("e", bbox)} AND abs({" + ".join(corner_sides)}) < 4)))"""
    exact_test = let(
        "given",
        parse_wkt_sql(wkt),
        let("drawn", _outline_sql("given"), _outlines_intersect_sql(area, "drawn")),
    )
    return F.expr(
        f"IF({is_on_boundary}, {exact_test}, {_point_in_polygon_sql(area, f'{bbox}.xmin', f'{bbox}.ymin')})"
    )


def covers_point(outline: str, x: str, y: str) -> Column:
    """True if a point lies inside an outline or on its boundary."""
    return F.expr(
        f"""
        ({_point_in_polygon_sql(outline, x, y)})
        OR exists({outline}.members, runs -> exists(runs, run ->
            {x} >= run.xmin AND {x} <= run.xmax AND {y} >= run.ymin AND {y} <= run.ymax
            AND exists(run.edges, e ->
                {_edge_overlaps_box_sql("e", x, y, x, y)} AND {_side("e", x, y)} = 0)))"""
    )


def is_self_intersecting(shape: str) -> Column:
    """True if two non-adjacent edges of the same ring of a parsed shape intersect."""
    index_gap = f"(j - i) * {_EDGES_PER_CHUNK} + n - m"
    intersecting_chunks = f"""
        transform(runs, (run_a, i) -> filter(runs, (run_b, j) ->
            j >= i AND {_boxes_intersect_sql("run_a", "run_b")} AND size(filter(run_a.edges, (e, m) ->
                {_edge_overlaps_chunk_sql("e", "run_b")} AND size(filter(run_b.edges, (f, n) ->
                    {index_gap} > 1 AND {index_gap} < size(ring) - 2 AND {_edges_intersect_sql("e", "f")}
                )) > 0)) > 0))"""
    ring_self_intersects = let(
        "ring",
        "filter(path, (p, k) -> k = 0 OR p != path[k - 1])",
        let(
            "runs",
            _edge_chunks_sql("ring"),
            f"size(flatten({intersecting_chunks})) > 0",
        ),
    )
    return F.expr(
        f"endswith({shape}.kind, 'POLYGON')"
        f" AND exists(flatten({shape}.members), path -> {ring_self_intersects})"
    )
