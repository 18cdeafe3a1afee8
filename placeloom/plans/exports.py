"""Export the catalog as JSON Lines, CSV deliveries, map tiles or a table clustered by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.geojson import point_to_geojson, shape_to_geojson
from placeloom.functions.grids import degree_cell, map_tile
from placeloom.functions.json_text import (
    build_json_object,
    format_nested_members,
    format_text_members,
)
from placeloom.functions.text import is_not_blank
from placeloom.functions.wkt import has_positions
from placeloom.operators.geometry_columns import with_shape
from placeloom.operators.ordering import concat_ordered, with_parts
from placeloom.operators.views import (
    denormalize_places,
    render_result_documents,
    build_result_rows,
    searchable_places,
)
from placeloom.sources.csv_files import write_delivery
from placeloom.sources.tables import (
    cluster_by_location,
    repartition_if_small,
    write_table,
)
from placeloom.sources.workspace import materialise

_TILE_COLUMNS = ["tile_x", "tile_y"]


def export_json_lines(catalog: Catalog, output_dir: str) -> DataFrame:
    """Write one JSON document per searchable place and return each written line with a summary."""
    documents = render_result_documents(
        build_result_rows(searchable_places(catalog), catalog.places)
    )
    documents.select("document").write.text(output_dir)
    return (
        documents.sparkSession.read.text(output_dir, lineSep="\n")
        .withColumn("keys", F.json_object_keys("value"))
        .selectExpr(
            "get_json_object(value, '$.id') AS id",
            "size(keys) AS n_fields",
            "array_contains(keys, 'polygon') AS has_polygon",
            "array_contains(keys, 'operation_hours') AS has_hours",
            "value AS document",
        )
    )


def export_csv(catalog: Catalog, output_dir: str) -> DataFrame:
    """Write all places except placeholders as a CSV delivery and return the rows as read back."""
    tag_lists = (
        catalog.place_tags.join(catalog.tag_names, "tag_key")
        .groupBy("place_key", "top_category_key")
        .agg(F.expr("array_join(sort_array(collect_set(name)), ',') AS category_tags"))
    )
    delivery_df = (
        denormalize_places(catalog)
        .where(is_not_blank("location_name"))
        .join(tag_lists, ["place_key", "top_category_key"], "left")
        .withColumn(
            "polygon_wkt", F.when(has_positions("footprint"), F.col("footprint"))
        )
    )
    return write_delivery(delivery_df, output_dir)


def export_map_tiles(catalog: Catalog, output_dir: str, zoom: int = 12) -> DataFrame:
    """Write one GeoJSON FeatureCollection per tile, sorted by tile for fast single-tile lookups.

    A place's geometry is its footprint, or its point if it has no renderable footprint. Dense
    tiles are rendered and sorted in parts, which are concatenated only once, at write time.
    """
    properties = ["location_name", "top_category AS category", "sub_category"]
    tiled_df = (
        searchable_places(catalog)
        .withColumns(
            {
                **map_tile(str(zoom)),
                "properties": build_json_object(format_text_members(*properties)),
            }
        )
        .select(
            *_TILE_COLUMNS, "id", "properties", "latitude", "longitude", "footprint"
        )
    )
    geometry = F.coalesce("drawn", point_to_geojson())
    feature = build_json_object(
        format_text_members("'Feature' AS type", "id"),
        *format_nested_members(
            {"geometry": geometry, "properties": F.col("properties")}
        ),
    )
    tile_parts = (
        with_shape(
            repartition_if_small(with_parts(tiled_df, _TILE_COLUMNS, "id")), "footprint"
        )
        .withColumn(
            "drawn",
            F.when(F.expr("size(shape.members) > 0"), shape_to_geojson("shape")),
        )
        .withColumn("feature", feature)
        .groupBy(*_TILE_COLUMNS, "part")
        .agg(
            F.expr("count(*) AS n_features"),
            F.expr("count(drawn) AS n_footprints"),
            concat_ordered("feature", order="id").alias("features"),
        )
    )
    feature_collection = F.concat(
        F.lit('{"type":"FeatureCollection","features":['),
        concat_ordered("features", order="part"),
        F.lit("]}"),
    )
    tiles = (
        materialise(tile_parts)
        .repartitionByRange(*_TILE_COLUMNS)
        .groupBy(_TILE_COLUMNS)
        .agg(
            F.expr("sum(n_features) AS n_features"),
            F.expr("sum(n_footprints) AS n_footprints"),
            feature_collection.alias("collection"),
        )
    )
    return write_table(tiles.sortWithinPartitions(_TILE_COLUMNS), output_dir)


def export_by_location(
    places: DataFrame, output_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Write places with their grid cell, clustered by location, and return them as read back."""
    return write_table(
        cluster_by_location(places.withColumns(degree_cell(cells_per_degree))),
        output_dir,
    )
