"""Derive point, shape and GeoJSON columns from coordinates and WKT, flagging invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.binding import evaluate_once
from placeloom.functions.geodesy import wrap_longitude
from placeloom.functions.geojson import geojson_type, point_to_geojson, shape_to_geojson
from placeloom.functions.wkt import (
    FOOTPRINT_KINDS,
    normalize_footprint,
    parse_wkt,
    position_count,
)


def with_shape(df: DataFrame, wkt_col: str) -> DataFrame:
    """Add `shape`, parsed once from a WKT column; null where the WKT is blank or malformed."""
    return df.withColumn("shape", evaluate_once(parse_wkt(wkt_col)))


def with_point(df: DataFrame) -> DataFrame:
    """Validate the coordinates and add `x`, `y` and `wkt`, or an `error` code if they are invalid.

    `wrapped` is true where the longitude had to be wrapped into range.
    """
    error_sql = """
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
             WHEN abs(latitude) > 90 THEN 'bad_latitude'
             WHEN abs(longitude) >= double('inf') THEN 'bad_longitude' END"""
    return (
        df.withColumn("error", F.expr(error_sql))
        .withColumn("x", F.when(F.isnull("error"), wrap_longitude()))
        .withColumn("y", F.expr("IF(error IS NULL, latitude, NULL)"))
        .selectExpr(
            "*",
            "(x != longitude) IS TRUE AS wrapped",
            "concat('POINT (', x, ' ', y, ')') AS wkt",
        )
    )


def with_footprint(df: DataFrame) -> DataFrame:
    """Parse `polygon_wkt` and add its `status`, plus `shape` and geometry counts where 'ok'."""
    status_sql = f"""
        CASE WHEN shape IS NULL THEN 'ill_formed'
             WHEN shape.kind IN {FOOTPRINT_KINDS} THEN 'ok'
             ELSE 'wrong_kind' END"""
    count_cols = {
        "n_members": F.expr("array_size(shape.members)"),
        "n_holes": F.expr(
            "array_size(flatten(shape.members)) - array_size(shape.members)"
        ),
        "n_positions": position_count("shape"),
    }
    return (
        with_shape(
            df.withColumn("footprint", normalize_footprint("polygon_wkt")), "footprint"
        )
        .withColumn("status", F.expr(status_sql))
        .withColumn("shape", F.expr("IF(status = 'ok', shape, NULL)"))
        .withColumns(count_cols)
    )


def with_geojson(df: DataFrame, wkt_col: str) -> DataFrame:
    """Add `geojson_type`, `n_positions` and `geojson`; all null if the WKT can't be converted."""
    return (
        with_shape(df, wkt_col)
        .withColumn("geojson_type", geojson_type("shape"))
        .withColumn(
            "n_positions", F.when(F.isnotnull("geojson_type"), position_count("shape"))
        )
        .withColumn("geojson", shape_to_geojson("shape"))
        .drop("shape")
    )


def with_point_geojson(df: DataFrame) -> DataFrame:
    """Add the same columns as `with_geojson` for the point at `latitude` and `longitude`."""
    return df.withColumns(
        {
            "geojson_type": F.lit("Point"),
            "n_positions": F.lit(1),
            "geojson": point_to_geojson(),
        }
    )
