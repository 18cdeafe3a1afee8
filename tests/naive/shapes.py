"""WKT by way of JSON, and planar predicates in exact rational arithmetic."""

import json
import math
import re
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, groupby, pairwise

from tests.naive.text import NUMBER_PATTERN

_NESTING_DEPTHS = {
    "POINT": 1,
    "LINESTRING": 1,
    "POLYGON": 2,
    "MULTIPOINT": 2,
    "MULTILINESTRING": 2,
    "MULTIPOLYGON": 3,
}


@dataclass
class Shape:
    kind: str
    members: list

    @cached_property
    def paths(self) -> list:
        return [path for member in self.members for path in member]

    @cached_property
    def positions(self) -> list:
        return [position for path in self.paths for position in path]

    @cached_property
    def box(self) -> tuple:
        return _bounding_box(self.positions) if self.members else (None,) * 4

    @cached_property
    def edges(self) -> list:
        return [
            edge
            for path in self.paths
            for edge in pairwise(path if len(path) > 1 else path * 2)
        ]

    @property
    def filled(self) -> bool:
        return self.kind.endswith("POLYGON")

    @property
    def geojson(self) -> dict | None:
        first = self.members[0] if self.members else []
        renderings = {
            "POINT": ("Point", self.positions and self.positions[0]),
            "LINESTRING": ("LineString", self.positions),
            "POLYGON": ("Polygon", first),
            "MULTIPOINT": ("MultiPoint", self.positions),
            "MULTIPOLYGON": ("MultiPolygon", self.members),
        }
        if self.kind not in renderings:
            return None
        return json.loads(
            json.dumps(dict(zip(("type", "coordinates"), renderings[self.kind])))
        )


def _is_nested(value, depth: int) -> bool:
    if depth == 0:
        return isinstance(value, tuple) and all(map(math.isfinite, value))
    return (
        isinstance(value, list)
        and bool(value)
        and all(_is_nested(v, depth - 1) for v in value)
    )


@cache
def parse(wkt) -> Shape | None:
    kind, body = re.fullmatch(
        r"\s*([A-Z]*)(.*)", (wkt or "").upper(), re.DOTALL
    ).groups()
    if kind not in _NESTING_DEPTHS:
        return None
    if body.strip() == "EMPTY":
        return Shape(kind, [])
    as_json = (
        re.sub(
            rf"({NUMBER_PATTERN})\s+({NUMBER_PATTERN})", r'{"x":"\1","y":"\2"}', body
        )
        .replace("(", "[")
        .replace(")", "]")
    )
    try:
        tree = json.loads(as_json, object_hook=lambda p: (float(p["x"]), float(p["y"])))
    except ValueError:
        return None
    if kind == "MULTIPOINT" and isinstance(tree, list):
        tree = [[member] if isinstance(member, tuple) else member for member in tree]
    if not _is_nested(tree, _NESTING_DEPTHS[kind]):
        return None
    members = tree if kind.startswith("MULTI") else [tree]
    shape = Shape(
        kind, members if kind.endswith("POLYGON") else [[path] for path in members]
    )
    if shape.filled:
        return (
            shape
            if all(len(ring) >= 4 and ring[0] == ring[-1] for ring in shape.paths)
            else None
        )
    return (
        shape
        if all((len(path) == 1) == kind.endswith("POINT") for path in shape.paths)
        else None
    )


def _bounding_box(positions) -> tuple:
    xs, ys = zip(*positions)
    return min(xs), min(ys), max(xs), max(ys)


def _boxes_intersect(a, b) -> bool:
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


@cache
def _orientation(a, b, c) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def edges_intersect(e, f) -> bool:
    return (
        _boxes_intersect(_bounding_box(e), _bounding_box(f))
        and _orientation(*e, f[0]) * _orientation(*e, f[1]) <= 0
        and _orientation(*f, e[0]) * _orientation(*f, e[1]) <= 0
    )


def _contains_point(shape: Shape, p) -> bool:
    """Counts the edges above the position, where the jobs count those to its east."""

    def edges_above(rings) -> int:
        spanning = [
            sorted(e)
            for ring in rings
            for e in pairwise(ring)
            if (e[0][0] > p[0]) != (e[1][0] > p[0])
        ]
        return sum(_orientation(*edge, p) < 0 for edge in spanning)

    return shape.filled and any(edges_above(rings) % 2 for rings in shape.members)


def intersect(a: Shape | None, b: Shape | None) -> bool:
    if not (a and b and a.members and b.members and _boxes_intersect(a.box, b.box)):
        return False
    if any(
        _contains_point(outer, path[-1])
        for outer, inner in ((a, b), (b, a))
        for path in inner.paths
    ):
        return True
    near = [e for e in a.edges if _boxes_intersect(_bounding_box(e), b.box)]
    return any(
        edges_intersect(e, f)
        for f in b.edges
        if _boxes_intersect(_bounding_box(f), a.box)
        for e in near
    )


def covers(shape: Shape | None, x: float, y: float) -> bool:
    return intersect(shape, Shape("POINT", [[[(x, y)]]]))


def is_self_intersecting(shape: Shape) -> bool:
    def crosses(ring) -> bool:
        edges = list(pairwise(position for position, _ in groupby(ring)))
        apart = (
            (i, j)
            for i, j in combinations(range(len(edges)), 2)
            if 1 < j - i < len(edges) - 1
        )
        return any(edges_intersect(edges[i], edges[j]) for i, j in apart)

    return shape.filled and any(map(crosses, shape.paths))
