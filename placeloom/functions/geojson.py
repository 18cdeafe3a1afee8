"""GeoJSON geometries (RFC 7946) for points and parsed shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WKT keyword -> (GeoJSON type, SQL template that extracts its coordinates from the nested
# member/path/position arrays). MULTILINESTRING is not rendered in search results.
_GEOJSON_TEMPLATES = {
    "POINT": ("Point", "{}[0][0][0]"),
    "LINESTRING": ("LineString", "{}[0][0]"),
    "POLYGON": ("Polygon", "{}[0]"),
    "MULTIPOINT": ("MultiPoint", "flatten(flatten({}))"),
    "MULTIPOLYGON": ("MultiPolygon", "{}"),
}


def _format_geometry(geometry_type: Column, coordinates: Column) -> Column:
    return F.concat(
        F.lit('{"type":"'),
        geometry_type,
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )


def point_to_geojson(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Serialise coordinates as a GeoJSON Point, longitude first."""
    return _format_geometry(F.lit("Point"), F.to_json(F.array(longitude, latitude)))


def geojson_type(shape: str) -> Column:
    """Return the GeoJSON type of a shape, or null if the type is unsupported."""
    cases = " ".join(
        f"WHEN '{kind}' THEN '{name}'" for kind, (name, _) in _GEOJSON_TEMPLATES.items()
    )
    return F.expr(f"CASE {shape}.kind {cases} END")


def shape_to_geojson(shape: str) -> Column:
    """Serialise a shape as GeoJSON, preserving vertex order; null if its type is unsupported."""
    nested_coordinates = f"""
        transform({shape}.members, member ->
            transform(member, path -> transform(path, p -> array(p.x, p.y))))"""
    cases = " ".join(
        f"WHEN {shape}.kind = '{kind}' THEN to_json({template.format(nested_coordinates)})"
        for kind, (_, template) in _GEOJSON_TEMPLATES.items()
    )
    coordinates = F.expr(f"CASE WHEN size({shape}.members) = 0 THEN '[]' {cases} END")
    return _format_geometry(geojson_type(shape), coordinates)
