"""Spatial indexing: 3D grid cubes, a Z-order curve, degree cells and web-map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.geodesy import is_valid_point, wrap_longitude

_Z_ORDER_STEPS = 2**31 - 1
_CLIQUE_AXIS_BITS = 21


def cube_key(prefix: str, side_m: str) -> Column:
    """Return the join key of the grid cube, `side_m` metres wide, that contains a position."""
    indexes = ", ".join(f"floor({prefix}{axis} / {side_m})" for axis in "xyz")
    return F.expr(f"xxhash64(double({side_m}), {indexes})")


def cube_keys_within(prefix: str, side_m: str, radius_m: str) -> Column:
    """Return the `cube_key` of every cube within `radius_m` of a position, plus a few extras."""
    x, y, z = (
        f"sequence(floor(({prefix}{axis} - {radius_m}) / {side_m}),"
        f" floor(({prefix}{axis} + {radius_m}) / {side_m}))"
        for axis in "xyz"
    )
    return F.expr(f"""
        array_distinct(flatten(flatten(
            transform({x}, i -> transform({y}, j -> transform({z}, k ->
                xxhash64(double({side_m}), i, j, k)))))))""")


def clique_cube_id(radius_m: float) -> Column:
    """Return a position's cube ID. Any two positions in the same cube lie within `radius_m`."""
    side_m = 0.999 * radius_m / math.sqrt(3)
    index_offset = 2 ** (_CLIQUE_AXIS_BITS - 1)
    if side_m * index_offset < 6.4e6:
        raise ValueError(f"cubes for a radius of {radius_m} m are too many to number")
    return F.expr(
        " + ".join(
            f"shiftleft(floor({axis} / {side_m}D) + {index_offset}, {_CLIQUE_AXIS_BITS * i})"
            for i, axis in enumerate("xyz")
        )
    )


def z_order_key(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return a point's Z-order key at centimetre resolution. Nearby points mostly sort together.

    Parsing a binary string as base four inserts a zero between its bits, ready for interleaving.
    """
    lon_bits, lat_bits = (
        f"CAST(conv(bin(floor({fraction} * {_Z_ORDER_STEPS})), 4, 10) AS bigint)"
        for fraction in (
            f"pmod({longitude} + 180, 360) / 360",
            f"({latitude} + 90) / 360",
        )
    )
    return F.expr(f"{lat_bits} * 2 + {lon_bits}")


def locality_key() -> Column:
    """Return a point's `z_order_key` truncated to about a kilometre, or -1 for an invalid point."""
    return (
        F.when(is_valid_point(), F.shiftright(z_order_key(), 32))
        .otherwise(-1)
        .cast("int")
    )


def degree_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return a point's `cell_x` and `cell_y` in a regular degree grid, for `withColumns`."""
    return {
        "cell_x": F.floor(wrap_longitude() * cells_per_degree).cast("int"),
        "cell_y": F.expr(f"int(floor(latitude * {cells_per_degree}))"),
    }


def map_tile(zoom: str) -> dict[str, Column]:
    """Return a point's Web Mercator `tile_x` and `tile_y`, clamping polar points to edge tiles."""
    tiles_per_axis = F.expr(f"pow(2, {zoom})")
    fractions = {
        "tile_x": (wrap_longitude() + 180) / 360,
        "tile_y": F.expr(
            "(1 - signum(latitude) * asinh(tan(radians(abs(latitude)))) / pi()) / 2"
        ),
    }
    return {
        name: F.greatest(
            F.least(F.floor(tiles_per_axis * fraction), tiles_per_axis - 1), F.lit(0)
        ).cast("int")
        for name, fraction in fractions.items()
    }
