"""Points and distances on the WGS 84 ellipsoid.

Proximity calculations use *positions*: earth-centred, earth-fixed (ECEF) x, y and z in metres.
These have no discontinuity at the antimeridian or the poles, and the straight-line distance between
two of them, the *chord*, needs no trigonometry. A position is stored as three columns with a common
prefix, and the functions here take that prefix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.binding import let

# The WGS 84 ellipsoid.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563
SEMI_MINOR_M = SEMI_MAJOR_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Up to this range, a chord's arc length at the earth's mean radius is within 1 ppm of the geodesic.
SHORT_RANGE_M = 300_000.0
MAX_CHORD_M = 2 * SEMI_MAJOR_M + 1

_MEAN_DIAMETER_M = 2 * (2 * SEMI_MAJOR_M + SEMI_MINOR_M) / 3
_BISECTION_ITERATIONS = 22


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True for finite coordinates with a latitude in [-90, 90]. Spark orders NaN above infinity."""
    return F.expr(f"abs({latitude}) <= 90 AND abs({longitude}) < double('inf')")


def _wrap_longitude_sql(longitude: str) -> str:
    remainder = f"({longitude} % 360)"
    return f"({remainder} + CASE WHEN {remainder} >= 180 THEN -360 WHEN {remainder} < -180 THEN 360 ELSE 0 END)"


def wrap_longitude(longitude: str = "longitude") -> Column:
    """Wrap a longitude outside [-180, 180] into [-180, 180), leaving other values unchanged."""
    return F.expr(
        f"IF(abs({longitude}) <= 180, {longitude}, {_wrap_longitude_sql(longitude)})"
    )


def position(
    prefix: str = "", latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return the ECEF position columns of a valid point, for `withColumns`."""
    sin_lat = f"sin(radians({latitude}))"
    normal_radius = (
        f"{SEMI_MAJOR_M}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * {sin_lat} * {sin_lat})"
    )
    axis_distance = (
        f"IF(abs({latitude}) = 90, 0D, {normal_radius} * cos(radians({latitude})))"
    )
    return {
        f"{prefix}x": F.expr(
            f"{axis_distance} * cos(radians({_wrap_longitude_sql(longitude)}))"
        ),
        f"{prefix}y": F.expr(
            f"{axis_distance} * sin(radians({_wrap_longitude_sql(longitude)}))"
        ),
        f"{prefix}z": F.expr(
            f"{normal_radius} * {1 - ECCENTRICITY_SQUARED}D * {sin_lat}"
        ),
    }


def _chord_length_sql(a: str, b: str) -> str:
    return (
        f"sqrt({' + '.join(f'({a}{i} - {b}{i}) * ({a}{i} - {b}{i})' for i in 'xyz')})"
    )


def chord(a: str, b: str) -> Column:
    """Return the chord length in metres between two positions, a lower bound on their distance."""
    return F.expr(_chord_length_sql(a, b))


def distance_to_chord(distance_m: str) -> Column:
    """Convert a distance to a chord length on a spherical earth, which is exact at short range."""
    return F.expr(f"""
        IF({distance_m} < {_MEAN_DIAMETER_M * math.pi / 2}D,
           {_MEAN_DIAMETER_M}D * sin({distance_m} / {_MEAN_DIAMETER_M}D),
           {MAX_CHORD_M}D)""")


def distance_bounds(min_chord: str, max_chord: str) -> tuple[Column, Column]:
    """Return lower and upper bounds on the geodesic distance for a range of chord lengths."""
    max_diameter = 2 * SEMI_MAJOR_M**2 / SEMI_MINOR_M
    min_diameter = 2 * SEMI_MINOR_M**2 / SEMI_MAJOR_M
    return (
        F.expr(
            f"0.999D * {max_diameter}D * asin(least(1D, {min_chord} / {max_diameter}D))"
        ),
        F.expr(
            f"1.006D * {min_diameter}D * asin(least(1D, {max_chord} / {min_diameter}D))"
        ),
    )


def short_distance(a: str, b: str) -> Column:
    """Return the geodesic distance in metres between positions at most `SHORT_RANGE_M` apart."""
    return F.expr(
        f"{_MEAN_DIAMETER_M}D * asin({_chord_length_sql(a, b)} / {_MEAN_DIAMETER_M}D)"
    )


def _long_range_distance(a: str, b: str) -> Column:
    """Return the geodesic distance in metres, using the leading terms of Vincenty (1975).

    The longitude difference on Bessel's auxiliary sphere is found by bisection. Unlike the usual
    fixed-point iteration, this also converges for antipodal points.
    """
    beta_a, beta_b = (
        f"atan2({p}z, {1 - FLATTENING}D * hypot({p}x, {p}y))" for p in (a, b)
    )
    endpoint_terms = f"""
        named_struct(
            'sines', sin({beta_a}) * sin({beta_b}),
            'cosines', cos({beta_a}) * cos({beta_b}),
            'turn', abs(atan2({a}x * {b}y - {a}y * {b}x, {a}x * {b}x + {a}y * {b}y)))"""

    def central_angle_sql(delta_lon: str) -> str:
        return f"acos(greatest(-1D, ends.sines + ends.cosines * cos({delta_lon})))"

    is_below_root = let(
        "arc",
        central_angle_sql("turn + step"),
        "(turn + step - ends.turn) * sin(arc)"
        f" < {FLATTENING}D * arc * ends.cosines * sin(turn + step)",
    )
    steps = ", ".join(
        f"{FLATTENING * math.pi / 2**i}D" for i in range(1, _BISECTION_ITERATIONS + 1)
    )
    aux_delta_lon = f"""
        aggregate(array({steps}), ends.turn, (turn, step) ->
            IF(turn + step <= pi() AND {is_below_root}, turn + step, turn))"""
    series_coeff = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED) / 4
    cos_sq_alpha = f"1 - pow((solved - ends.turn) / ({FLATTENING}D * arc), 2)"
    length = f"""
        {SEMI_MINOR_M}D * (1 + {series_coeff}D * tilt * (1 - {0.75 * series_coeff}D * tilt))
        * (arc - {series_coeff}D * (1 - {2 * series_coeff}D * tilt)
                 * sin(arc) * (tilt * cos(arc) - 2 * ends.sines))"""
    return F.expr(
        let(
            "ends",
            endpoint_terms,
            let(
                "solved",
                aux_delta_lon,
                let(
                    "arc",
                    central_angle_sql("solved"),
                    let("tilt", cos_sq_alpha, length),
                ),
            ),
        )
    )


def distance(a: str, b: str) -> Column:
    """Return the geodesic distance in metres between any two positions, accurate to a few ppm."""
    is_short_range = F.expr(f"{_chord_length_sql(a, b)} <= {SHORT_RANGE_M}D")
    return F.when(is_short_range, short_distance(a, b)).otherwise(
        _long_range_distance(a, b)
    )


def bounding_box_filter(latitude: float, longitude: float, radius_m: float) -> Column:
    """Build a `latitude`/`longitude` filter that covers a circle and supports Parquet pushdown."""
    angular_radius = (
        radius_m / (SEMI_MAJOR_M * (1 - ECCENTRICITY_SQUARED)) * 1.0001 + 1e-12
    )
    delta_lat = min(math.degrees(angular_radius), 180.0)
    lat_filter = (
        f"latitude >= {latitude - delta_lat}D AND latitude <= {latitude + delta_lat}D"
    )
    if abs(latitude) + delta_lat >= 90:
        return F.expr(lat_filter)
    delta_lon = math.degrees(
        math.asin(min(1.0, math.sin(angular_radius) / math.cos(math.radians(latitude))))
    )
    centre_lon = math.remainder(longitude, 360)
    lon_filters = [
        f"longitude >= {centre_lon + offset - delta_lon}D AND longitude <= {centre_lon + offset + delta_lon}D"
        for offset in (-360, 0, 360)
        if abs(centre_lon + offset) - delta_lon <= 180
    ]
    return F.expr(
        f"{lat_filter} AND ({' OR '.join(lon_filters)} OR longitude < -180D OR longitude > 180D)"
    )
