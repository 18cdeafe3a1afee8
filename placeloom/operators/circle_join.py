"""Spatial join between circles of any radius and the points they contain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions import geodesy
from placeloom.functions.grids import cube_key, cube_keys_within
from placeloom.operators.joins import (
    balanced_join,
    explode_keys,
    materialize_and_measure,
)
from placeloom.operators.settings import FACTORY_DEFAULTS
from placeloom.operators.sieve import NO_FILTER_TERMS, FilterTerms

_MIN_CUBE_SIZE_M = 128
_TIER_FACTOR = 8


def build_site_circles(sites: DataFrame) -> DataFrame:
    """Convert user sites to circles, dropping those with invalid coordinates or no radius."""
    return (
        sites.where(geodesy.is_valid_point())
        .where("radius_m IS NOT NULL AND NOT isnan(radius_m)")
        .selectExpr(
            "centre_id",
            "latitude AS centre_latitude",
            "longitude AS centre_longitude",
            f"IF(radius_m <= 0, {FACTORY_DEFAULTS.radius}D, radius_m) AS radius_m",
        )
    )


def circle_join(
    circles: DataFrame,
    points: DataFrame,
    condition: Column | None = None,
    filter_terms: FilterTerms = NO_FILTER_TERMS,
) -> DataFrame:
    """Join each circle to the points within its radius, returning all columns and `distance_m`.

    Circles have `centre_latitude`, `centre_longitude` and `radius_m`; points have `latitude` and
    `longitude`. Space is indexed by a multi-resolution grid of cubes. Each circle uses the smallest
    cube size that is at least its radius, so it overlaps few cubes regardless of its size. Each
    point is in exactly one cube per size in use, so there are no duplicate pairs. `filter_terms` is
    passed to `balanced_join`; see that function for details.
    """
    is_short_range = F.expr(f"radius_m <= {geodesy.SHORT_RANGE_M}")
    chord_radius = F.when(
        is_short_range, geodesy.distance_to_chord("radius_m")
    ).otherwise(F.expr(f"least(radius_m, {geodesy.MAX_CHORD_M}D)"))
    exponent_sql = f"ceil(log({_TIER_FACTOR}, greatest(reach / {_MIN_CUBE_SIZE_M}, 1)))"
    indexed_circles = materialize_and_measure(
        circles.where(geodesy.is_valid_point("centre_latitude", "centre_longitude"))
        .where("radius_m >= 0 AND NOT isnan(radius_m)")
        .withColumns(geodesy.position("centre_", "centre_latitude", "centre_longitude"))
        .withColumn("reach", chord_radius)
        .withColumn(
            "tier",
            F.expr(f"int({_MIN_CUBE_SIZE_M} * pow({_TIER_FACTOR}, {exponent_sql}))"),
        )
        .withColumn("cubes", cube_keys_within("centre_", "tier", "reach")),
        copies="size(cubes)",
    )
    in_range = geodesy.chord("centre_", "") <= F.col("reach")
    points_xyz = points.withColumns(geodesy.position())
    joined_groups = [
        balanced_join(
            explode_keys(
                points_xyz, [cube_key("", str(cube_size)) for cube_size in group.tiers]
            ),
            group.rows.withColumn("bucket", F.explode("cubes")).drop("cubes"),
            group,
            condition=in_range if condition is None else in_range & condition,
            marks=filter_terms,
        )
        for group in indexed_circles.by_tiers()
    ]
    pairs = reduce(DataFrame.unionByName, joined_groups)
    if max(indexed_circles.tiers, default=0) <= geodesy.SHORT_RANGE_M:
        pairs = pairs.withColumn("distance_m", geodesy.short_distance("centre_", ""))
    else:
        pairs = pairs.withColumn("distance_m", geodesy.distance("centre_", ""))
        pairs = pairs.where("distance_m <= radius_m")
    return pairs.select(*circles.columns, *points.columns, "distance_m")
