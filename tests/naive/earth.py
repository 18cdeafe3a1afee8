"""Geodesic distances by Vincenty's full series, with a midpoint search if it doesn't converge."""

from functools import cache
from math import atan, atan2, cos, hypot, isfinite, pi, radians, remainder, sin, tan

A, F = 6378137.0, 1 / 298.257223563
B = A * (1 - F)


def is_valid_position(latitude, longitude) -> bool:
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and isfinite(longitude)
    )


def wrap_longitude(longitude: float) -> float:
    return longitude if abs(longitude) <= 180 else (longitude + 180) % 360 - 180


def point(row) -> tuple[float, float]:
    return row.latitude, row.longitude


def is_within_radius(a, b, radius_m: float) -> bool:
    return abs(a[0] - b[0]) * 110_000 <= radius_m and metres(a, b) <= radius_m


@cache
def metres(a, b) -> float:
    a, b = (
        (lat, 0.0 if abs(lat) == 90 else remainder(lon, 360)) for lat, lon in (a, b)
    )
    distance = _vincenty_distance(a, b)
    if distance is not None:
        return distance
    mid_longitude = a[1] + remainder(b[1] - a[1], 360) / 2
    midpoints = [(step / 20, mid_longitude) for step in range(-1800, 1801)]
    return min(
        (_vincenty_distance(a, mid) or 2 * pi * A)
        + (_vincenty_distance(mid, b) or 2 * pi * A)
        for mid in midpoints
    )


def _vincenty_distance(a, b):
    u1, u2 = (atan((1 - F) * tan(radians(p[0]))) for p in (a, b))
    lam = delta_lon = radians(remainder(b[1] - a[1], 360))
    for _ in range(200):
        sin_sigma = hypot(
            cos(u2) * sin(lam), cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)
        )
        cos_sigma = sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)
        if sin_sigma == 0:
            return 0.0
        sigma = atan2(sin_sigma, cos_sigma)
        sin_alpha = cos(u1) * cos(u2) * sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * sin(u1) * sin(u2) / cos_sq_alpha
            if cos_sq_alpha > 1e-15
            else 0.0
        )
        c = F / 16 * cos_sq_alpha * (4 + F * (4 - 3 * cos_sq_alpha))
        prev_lam = lam
        lam = delta_lon + (1 - c) * F * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
        if abs(lam - prev_lam) < 1e-15 and abs(lam) <= pi:
            u_sq = cos_sq_alpha * (A**2 - B**2) / B**2
            coeff_a = 1 + u_sq / 16384 * (
                4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))
            )
            coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
            third_term = (
                coeff_b
                / 6
                * cos_2sigma_m
                * (4 * sin_sigma**2 - 3)
                * (4 * cos_2sigma_m**2 - 3)
            )
            return (
                B
                * coeff_a
                * (
                    sigma
                    - coeff_b
                    * sin_sigma
                    * (
                        cos_2sigma_m
                        + coeff_b
                        / 4
                        * (cos_sigma * (2 * cos_2sigma_m**2 - 1) - third_term)
                    )
                )
            )
    return None
