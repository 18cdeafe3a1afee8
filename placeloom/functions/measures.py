"""Ground area and perimeter of shapes on the WGS 84 ellipsoid.

Edges are linear in degrees, so both measures are line integrals along the edges, evaluated with
three-point Gauss-Legendre quadrature. Area uses Green's theorem. Longitudes are relative to the
first vertex of each ring, which preserves precision for very small footprints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.binding import let
from placeloom.functions.geodesy import ECCENTRICITY_SQUARED, SEMI_MAJOR_M
from placeloom.functions.wkt import is_polygonal

# (fractional position along an edge, weight)
_QUADRATURE_NODES = [
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
]

# Metres per degree of latitude and longitude at latitude `phi` (in radians).
_EQUATOR_DEGREE_M = math.radians(SEMI_MAJOR_M)
_CURVATURE_TERM_SQL = f"(1 - {ECCENTRICITY_SQUARED}D * pow(sin(phi), 2))"
_METRES_PER_DEGREE_LAT_SQL = f"{_EQUATOR_DEGREE_M * (1 - ECCENTRICITY_SQUARED)}D / pow({_CURVATURE_TERM_SQL}, 1.5D)"
_METRES_PER_DEGREE_LON_SQL = (
    f"{_EQUATOR_DEGREE_M}D * cos(phi) / sqrt({_CURVATURE_TERM_SQL})"
)


def _ring_integral_sql(integrand: str) -> str:
    """Integrate over `ring`. The integrand may use edge endpoints `p`, `q`, `node.t` and `phi`."""
    nodes = ", ".join(
        f"named_struct('t', {t}D, 'weight', {weight}D)"
        for t, weight in _QUADRATURE_NODES
    )
    node_value = let("phi", "radians(p.y + node.t * (q.y - p.y))", integrand)
    return f"""
        aggregate(
            zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (p, q) ->
                aggregate(array({nodes}), 0D, (so_far, node) -> so_far + node.weight * {node_value})),
            0D, (so_far, edge) -> so_far + edge)"""


def area_m2(shape: str) -> Column:
    """Return the area in square metres, excluding holes; null unless the shape is polygonal."""
    signed_area = _ring_integral_sql(
        f"(p.x - ring[0].x + node.t * (q.x - p.x)) * {_METRES_PER_DEGREE_LON_SQL} * (q.y - p.y) * {_METRES_PER_DEGREE_LAT_SQL}"
    )
    ring_areas = f"""
        flatten(transform({shape}.members, rings ->
            transform(rings, (ring, i) -> IF(i = 0, 1, -1) * abs({signed_area}))))"""
    return F.when(
        is_polygonal(shape),
        F.expr(f"aggregate({ring_areas}, 0D, (total, a) -> total + a)"),
    )


def perimeter_m(shape: str) -> Column:
    """Return the perimeter in metres, including holes; null unless the shape is polygonal."""
    ring_length = _ring_integral_sql(
        f"sqrt(pow((q.x - p.x) * {_METRES_PER_DEGREE_LON_SQL}, 2) + pow((q.y - p.y) * {_METRES_PER_DEGREE_LAT_SQL}, 2))"
    )
    total_length = f"aggregate(flatten({shape}.members), 0D, (total, ring) -> total + {ring_length})"
    return F.when(is_polygonal(shape), F.expr(total_length))
