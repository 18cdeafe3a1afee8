"""Filters for a single search query.

Filter values are literals, so predicates on coordinates and on the name and footprint columns in
`schemas.PLACE_DERIVED_COLUMNS` are pushed down to the Parquet scan. Places stored without those
derived columns are always read.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions import geodesy, planar
from placeloom.functions.binding import evaluate_once
from placeloom.functions.text import match_form
from placeloom.functions.wkt import wkt_bbox_unchecked, wkt_kind
from placeloom.operators.shape_join import with_outline
from placeloom.sources.tables import repartition_if_small


def filter_by_text(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return rows whose columns equal the given values after normalization. `None` is ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(match_form(column) == match_form(F.lit(value)))
    return df


def filter_by_name(places: DataFrame, name: str) -> DataFrame:
    """Return places whose `location_name` equals `name` after normalization."""
    candidates = _prefilter_by_hints(
        places, F.col("name_form") == match_form(F.lit(name))
    )
    return filter_by_text(candidates, location_name=name)


def filter_cities(
    cities: DataFrame,
    country: str | None = None,
    region: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Filter cities by optional country, region and city name."""
    return filter_by_text(cities, country_code=country, region=region, name=city)


def filter_within_radius(
    places: DataFrame, latitude: float, longitude: float, radius_m: float
) -> DataFrame:
    """Return places within `radius_m` of the given point, with their `distance_m`."""
    centre = geodesy.position("centre_", f"{latitude}D", f"{longitude}D")
    is_short_range = radius_m <= geodesy.SHORT_RANGE_M
    distance_fn = geodesy.short_distance if is_short_range else geodesy.distance
    is_valid_circle = abs(latitude) <= 90 and radius_m >= 0
    return (
        places.where(
            geodesy.bounding_box_filter(latitude, longitude, radius_m)
            if is_valid_circle
            else F.lit(False)
        )
        .withColumns({**centre, **geodesy.position()})
        .withColumn("distance_m", evaluate_once(distance_fn("centre_", "")))
        .where(F.col("distance_m") <= radius_m)
        .select(*places.columns, "distance_m")
    )


def filter_intersecting(places: DataFrame, wkt: str) -> DataFrame:
    """Return places whose footprint intersects `wkt`, or no rows if it is empty or malformed."""
    area = with_outline(places.sparkSession.sql("SELECT :wkt AS wkt", {"wkt": wkt}))
    area_row = area.select(F.to_json("area")).first()
    if area_row is None:
        return places.limit(0)
    bounds = json.loads(area_row[0])
    bbox_overlap_sql = " AND ".join(
        f"footprint_box.{axis}min <= {bounds[f'{axis}max']}D"
        f" AND footprint_box.{axis}max >= {bounds[f'{axis}min']}D"
        for axis in "xy"
    )
    is_well_formed = wkt_kind("footprint").isNotNull()
    intersects_area = is_well_formed & planar.intersects("area", "footprint", "box")
    return (
        repartition_if_small(_prefilter_by_hints(places, F.expr(bbox_overlap_sql)))
        .withColumn("box", evaluate_once(wkt_bbox_unchecked("footprint")))
        .withColumn(
            "area", F.from_json(F.lit(area_row[0]), area.schema["area"].dataType)
        )
        .where(F.when(planar.boxes_intersect("area", "box"), intersects_area))
        .select(places.columns)
    )


def _prefilter_by_hints(places: DataFrame, condition: Column) -> DataFrame:
    """Filter places on their derived columns, keeping any that were stored without them."""
    if "name_form" not in places.columns:
        return places
    return places.where(condition | F.isnull("name_form"))
