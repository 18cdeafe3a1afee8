"""Repair invalid footprints so that their rows can be redelivered."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.binding import let, evaluate_once
from placeloom.functions.planar import is_self_intersecting
from placeloom.functions.text import is_not_blank
from placeloom.functions.wkt import (
    FOOTPRINT_KINDS,
    MEMBERS_TYPE,
    POSITION_PATTERN,
    polygon_to_wkt,
)
from placeloom.operators.geometry_columns import with_shape
from placeloom.operators.validation import with_rejection_reasons
from placeloom.session import register_pickle_by_value
from placeloom.sources.tables import repartition_if_small

register_pickle_by_value(__name__)

Vertex = tuple[Fraction, Fraction]

_RING_TEXTS_SQL = r"regexp_extract_all({}, r'\(([^()]++)(?:\)|\z)', 1)"
_IS_POSITION_SQL = rf"text RLIKE r'\A{POSITION_PATTERN}\z'"

_DEFECT_SQL = rf"""
    CASE WHEN shape.kind IN {FOOTPRINT_KINDS} THEN IF(is_tangled, 'self_crossing', NULL)
         WHEN NOT polygon_wkt RLIKE r'(?i)\A\s*(MULTI)?POLYGON\s*\(' THEN 'not_a_polygon'
         WHEN regexp_count(polygon_wkt, r'\(') > regexp_count(polygon_wkt, r'\)') THEN 'cut_off'
         WHEN exists({_RING_TEXTS_SQL.format("polygon_wkt")}, ring ->
             exists(split(ring, ','), text -> NOT {_IS_POSITION_SQL})) THEN 'bad_position'
         WHEN NOT polygon_wkt RLIKE r'(?i)\A\s*(MULTIPOLYGON\s*\(|POLYGON)\s*\(\s*\(\s*+[^(]'
             THEN 'bad_brackets'
         ELSE 'open_ring' END"""


def _recover_rings_sql() -> str:
    """Return SQL that builds closed rings from the parseable positions in `polygon_wkt`.

    The last position of a truncated WKT string may have lost digits, so it is discarded. A ring
    needs three distinct positions, and a polygon is dropped if its exterior ring is dropped.
    """
    trimmed_wkt_sql = r"regexp_replace(polygon_wkt, r',[^,()]*\z', '')"
    position_sql = let(
        "xy",
        r"CAST(regexp_extract_all(text, r'\S+', 0) AS array<double>)",
        "named_struct('x', xy[0], 'y', xy[1])",
    )
    ring_sql = let(
        "path",
        f"transform(filter(split(ring, ','), text -> {_IS_POSITION_SQL}), text -> {position_sql})",
        """CASE WHEN size(array_distinct(path)) < 3 THEN NULL
                WHEN path[0] = element_at(path, -1) THEN path
                ELSE concat(path, slice(path, 1, 1)) END""",
    )
    polygons_sql = rf"""
        transform(split({trimmed_wkt_sql}, r'\)\s*\)\s*,'), member ->
            transform({_RING_TEXTS_SQL.format("member")}, ring -> {ring_sql}))"""
    valid_polygons_sql = f"filter({polygons_sql}, rings -> get(rings, 0) IS NOT NULL)"
    return f"transform({valid_polygons_sql}, rings -> array_compact(rings))"


def repair_footprints(df: DataFrame) -> DataFrame:
    """Return delivered rows whose footprint has a `defect`, repairing `polygon_wkt` if possible.

    Open rings are closed, unparseable positions are dropped, and self-intersecting rings are split
    into simple rings covering the same area. `is_repaired` flags success, `damaged_wkt` holds the
    original WKT, and `reasons` lists the validation checks that the row still fails.

    Only rings that still self-intersect after closing are passed to the Python UDF.
    """
    untangle_udf = F.arrow_udf(_untangle_all, MEMBERS_TYPE)
    defective_df = (
        with_shape(
            repartition_if_small(df).where(is_not_blank("polygon_wkt")), "polygon_wkt"
        )
        .withColumn("is_tangled", is_self_intersecting("shape"))
        .withColumn("defect", evaluate_once(F.expr(_DEFECT_SQL)))
        .where("defect IS NOT NULL")
        .withColumn(
            "members",
            evaluate_once(
                F.expr(f"IF(defect = 'not_a_polygon', array(), {_recover_rings_sql()})")
            ),
        )
        .withColumn(
            "salvaged",
            F.expr("named_struct('kind', 'MULTIPOLYGON', 'members', members)"),
        )
        .withColumn(
            "tangle",
            evaluate_once(F.when(is_self_intersecting("salvaged"), F.col("members"))),
        )
        .withColumn("members", F.coalesce(untangle_udf("tangle"), "members"))
        .withColumn("kind", F.expr("IF(size(members) = 1, 'POLYGON', 'MULTIPOLYGON')"))
        .withColumn("mended", polygon_to_wkt("kind", "members"))
    )
    repaired_df = (
        with_shape(defective_df, "mended")
        .withColumn(
            "is_repaired",
            evaluate_once(F.isnotnull("shape") & ~is_self_intersecting("shape")),
        )
        .withColumn("damaged_wkt", F.col("polygon_wkt"))
        .withColumn("polygon_wkt", F.expr("IF(is_repaired, mended, polygon_wkt)"))
    )
    return with_rejection_reasons(
        repaired_df.select(*df.columns, "defect", "is_repaired", "damaged_wkt")
    )


def _untangle_all(shapes: pa.Array) -> pa.Array:
    """Rebuild polygons from simple rings, using fractions so that intersection points are exact."""
    needs_repair = shapes.is_valid().to_numpy(zero_copy_only=False)
    repaired_shapes = [
        [
            [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in polygon]
            for rings in members
            for polygon in _group_rings_into_polygons(_trace_rings(_split_edges(rings)))
        ]
        for members in shapes.drop_null().to_pylist()
    ]
    indices = pa.array(np.cumsum(needs_repair) - 1, mask=~needs_repair)
    return pa.array(repaired_shapes, shapes.type).take(indices)


def _cross_product(a: Vertex, b: Vertex, c: Vertex) -> Fraction:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _find_intersecting_boxes(mins: np.ndarray, maxs: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the other boxes that each box intersects, using a sweep along x."""
    order = np.argsort(mins[:, 0])
    starts = np.arange(1, len(order) + 1)
    counts = np.searchsorted(mins[order, 0], maxs[order, 0], "right") - starts
    left = np.repeat(order, counts)
    right = order[
        np.arange(counts.sum()) + np.repeat(starts - (counts.cumsum() - counts), counts)
    ]
    overlaps = (mins[left, 1] <= maxs[right, 1]) & (mins[right, 1] <= maxs[left, 1])
    box_idx, other_idx = np.hstack(
        [[left[overlaps], right[overlaps]], [right[overlaps], left[overlaps]]]
    )
    return np.split(
        other_idx[np.argsort(box_idx)],
        np.bincount(box_idx, minlength=len(order)).cumsum()[:-1],
    )


def _split_edges(rings: list[list[dict]]) -> list[tuple[Vertex, Vertex]]:
    """Split edges at every intersection. Duplicate segments bound no area and cancel in pairs."""
    endpoints = np.array(
        [[(p["x"], p["y"]) for p in edge] for ring in rings for edge in pairwise(ring)]
    )
    edges = [
        [tuple(map(Fraction, endpoint)) for endpoint in edge] for edge in endpoints
    ]
    neighbours = _find_intersecting_boxes(endpoints.min(axis=1), endpoints.max(axis=1))
    segment_counts = Counter()
    for (a, b), candidates in zip(edges, neighbours):
        split_points = {a, b}
        for j in candidates:
            c, d = edges[j]
            cross_c, cross_d = _cross_product(a, b, c), _cross_product(a, b, d)
            if cross_c == cross_d == 0:
                split_points |= {c, d}
            elif cross_c * cross_d <= 0:
                split_points.add(
                    tuple(
                        u + (v - u) * cross_c / (cross_c - cross_d)
                        for u, v in zip(c, d)
                    )
                )
        segment_counts.update(
            pairwise(sorted(p for p in split_points if min(a, b) <= p <= max(a, b)))
        )
    return [segment for segment, count in segment_counts.items() if count % 2]


def _trace_rings(segments: list[tuple[Vertex, Vertex]]) -> list[list[Vertex]]:
    """Traverse unvisited segments, emitting a ring whenever the path revisits a vertex."""
    adjacency = defaultdict(list)
    for a, b in segments:
        adjacency[a].append(b)
        adjacency[b].append(a)
    rings = []
    for start in adjacency:
        path, path_index = [start], {start: 0}
        while adjacency[path[-1]]:
            vertex = adjacency[path[-1]].pop(0)
            adjacency[vertex].remove(path[-1])
            if vertex in path_index:
                ring_start = path_index[vertex]
                rings.append([*path[ring_start:], vertex])
                while len(path) > ring_start:
                    del path_index[path.pop()]
            path_index[vertex] = len(path)
            path.append(vertex)
    return rings


def _has_edge_inside(ring: list[Vertex], other_ring: list[Vertex]) -> bool:
    """Return whether the midpoint of any edge of `ring` lies inside `other_ring`."""
    for start, end in pairwise(ring):
        x, y = (start[0] + end[0]) / 2, (start[1] + end[1]) / 2
        spanning_edges = [
            (a, b) for a, b in pairwise(other_ring) if (a[1] > y) != (b[1] > y)
        ]
        if (
            sum(
                (_cross_product(a, b, (x, y)) > 0) == (b[1] > y)
                for a, b in spanning_edges
            )
            % 2
        ):
            return True
    return False


def _group_rings_into_polygons(rings: list[list[Vertex]]) -> list[list[list[Vertex]]]:
    """Group overlapping rings into polygons. Inner rings become holes under the even-odd rule."""

    def doubled_area(ring: list[Vertex]) -> Fraction:
        return abs(sum(_cross_product(ring[0], a, b) for a, b in pairwise(ring)))

    polygons = []
    for ring in sorted(rings, key=doubled_area, reverse=True):
        overlapping = [
            polygon
            for polygon in polygons
            if any(_has_edge_inside(ring, other) for other in polygon)
        ]
        polygons = [polygon for polygon in polygons if polygon not in overlapping]
        polygons.append([*chain(*overlapping), ring])
    return polygons
