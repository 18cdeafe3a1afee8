"""Footprint reports: size, validity, and intersections with other footprints and with areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions import planar
from placeloom.functions.binding import evaluate_once
from placeloom.functions.measures import area_m2, perimeter_m
from placeloom.functions.text import hash_key
from placeloom.functions.wkt import has_positions, is_polygonal
from placeloom.operators.geometry_columns import with_shape
from placeloom.operators.joins import measure_and_join, materialize_and_join
from placeloom.operators.shape_join import shape_join
from placeloom.operators.views import with_brand, with_category
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise

_QUANTILE_ACCURACY = 10_000


def measure_footprints(places: DataFrame) -> DataFrame:
    """Compute `area_m2` and `perimeter_m` per place `id`; null unless the footprint is polygonal."""
    return with_shape(repartition_if_small(places), "footprint").select(
        "id",
        area_m2("shape").alias("area_m2"),
        perimeter_m("shape").alias("perimeter_m"),
    )


def estimate_area_quantiles(catalog: Catalog) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of footprint area per top category."""
    quantiles_sql = (
        f"percentile_approx(area, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        with_shape(
            with_category(repartition_if_small(catalog.places), catalog.categories),
            "footprint",
        )
        .where(is_polygonal("shape"))
        .withColumn("area", area_m2("shape"))
        .groupBy("top_category")
        .agg(F.expr("count(*) AS n_places"), F.expr(quantiles_sql))
        .selectExpr(
            "top_category",
            "n_places",
            "q[0] AS p50_m2",
            "q[1] AS p90_m2",
            "q[2] AS p99_m2",
        )
    )


def audit_footprints(places: DataFrame) -> DataFrame:
    """Check if each non-empty footprint covers its place's point, self-intersects or is shared."""
    coordinates_sql = (
        r"regexp_replace(to_json(shape.members), r':-0\.0(?=[,}])', ':0.0')"
    )
    audit_results = materialise(
        with_shape(
            repartition_if_small(places).where(has_positions("footprint")), "footprint"
        )
        .withColumn("outline", evaluate_once(planar.build_outline("shape")))
        .select(
            "id",
            planar.covers_point("outline", "longitude", "latitude").alias(
                "covers_point"
            ),
            planar.is_self_intersecting("shape").alias("self_crossing"),
            hash_key("shape.kind", coordinates_sql).alias("digest"),
        )
    )
    duplicate_counts = audit_results.groupBy("digest").count().where("count > 1")
    return materialize_and_join(
        audit_results, duplicate_counts, "digest", "left"
    ).selectExpr(
        "id", "covers_point", "self_crossing", "coalesce(count - 1, 0) AS n_sharing"
    )


def compute_brand_shares(areas: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each brand's place count, share and rank among the branded places in each area.

    Areas and footprints are deduplicated first, so each pair of geometries is compared only once.
    """
    brands_by_footprint = materialise(
        catalog.places.join(catalog.brands, "brand_key", "left_semi")
        .where(has_positions("footprint"))
        .groupBy("footprint", "brand_key")
        .count()
        .groupBy("footprint")
        .agg(F.expr("collect_list(struct(brand_key, count)) AS brands"))
    )
    areas = areas.withColumn("digest", hash_key("wkt"))
    area_window = Window.partitionBy("digest")
    shares = (
        shape_join(
            areas.select("digest", "wkt").distinct(),
            repartition_if_small(brands_by_footprint),
        )
        .selectExpr("digest", "inline(brands)")
        .groupBy("digest", "brand_key")
        .agg(F.expr("sum(count) AS n_places"))
        .withColumn("share", F.col("n_places") / F.sum("n_places").over(area_window))
        .withColumn(
            "brand_rank", F.rank().over(area_window.orderBy(F.desc("n_places")))
        )
    )
    return with_brand(
        materialize_and_join(areas.select("area_id", "digest"), shares, "digest"),
        catalog.brands,
    ).select("area_id", "brand_id", "brand", "n_places", "share", "brand_rank")


def find_overlapping_places(places: DataFrame) -> DataFrame:
    """Find pairs of places whose footprints intersect, with a `relation` based on parent links.

    Each pair of distinct footprints is compared only once, however many places share them.
    """
    with_footprint = places.where(has_positions("footprint")).withColumn(
        "digest", hash_key("footprint")
    )
    shapes = repartition_if_small(
        materialise(with_footprint.select("digest", "footprint").distinct())
    )
    intersecting_pairs = shape_join(
        shapes.toDF("digest_a", "wkt"),
        shapes.toDF("digest_b", "footprint"),
        F.expr("digest_a < digest_b"),
    ).union(shapes.select("digest", "digest"))

    def select_with_suffix(suffix: str) -> DataFrame:
        columns = ["digest", "id", "place_key", "parent_key"]
        return repartition_if_small(with_footprint).selectExpr(
            *(f"{column} AS {column}_{suffix}" for column in columns)
        )

    relation_sql = """
        CASE WHEN parent_key_a = place_key_b OR parent_key_b = place_key_a THEN 'parent'
             WHEN parent_key_a = parent_key_b THEN 'sibling'
             ELSE 'other' END AS relation"""
    pairs_with_place_a = measure_and_join(
        select_with_suffix("a"), intersecting_pairs, "digest_a"
    )
    return measure_and_join(
        select_with_suffix("b"),
        pairs_with_place_a,
        "digest_b",
        F.expr("digest_a != digest_b OR place_key_a < place_key_b"),
    ).selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", relation_sql
    )
