"""Proximity analysis: competitors, category co-location, district clustering and spatial outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions import geodesy
from placeloom.functions.grids import clique_cube_id
from placeloom.functions.text import is_not_blank
from placeloom.operators.components import connected_components
from placeloom.operators.joins import materialize_and_join
from placeloom.operators.ordering import lower_medians
from placeloom.operators.point_tree import PointTree
from placeloom.operators.views import with_category
from placeloom.sources.workspace import materialise

_POINT_COLUMNS = ["latitude", "longitude"]


def find_nearest_competitors(places: DataFrame, radius_m: float = 2000.0) -> DataFrame:
    """Count each branded, categorised place's competitors within `radius_m` and find the nearest.

    A competitor is a place with the same category and a different brand.
    """
    outlet_columns = ["scope", "label", *_POINT_COLUMNS]
    outlets = places.selectExpr(
        "id", "category_key AS scope", "brand_key AS label", *_POINT_COLUMNS
    ).dropna()
    tree = PointTree(
        outlets.groupBy(outlet_columns).agg(
            F.expr("min(id) AS rival_id"), F.expr("count(*) AS weight")
        ),
        key="rival_id",
    )
    probes = tree.points.selectExpr(
        "position AS probe", "label AS own_label", *outlet_columns
    )
    competitor_counts = (
        tree.counts_within(probes, ["probe", "own_label"], radius_m, by=["label"])
        .groupBy("probe")
        .agg(F.expr("sum(IF(label = own_label, 0, n_near)) AS n_rivals"))
    )
    nearest = tree.nearest(probes, "probe", k=1, within_m=radius_m, other_label=True)
    competitor_stats = probes.join(competitor_counts, "probe").join(
        nearest, "probe", "left"
    )
    return materialize_and_join(outlets, competitor_stats, outlet_columns).select(
        "id", "n_rivals", "rival_id", "distance_m"
    )


def compute_colocation(catalog: Catalog, radius_m: float = 200.0) -> DataFrame:
    """For each pair of top categories, count places in the first with a neighbour in the second."""
    places = with_category(catalog.places, catalog.categories).withColumn(
        "kind", F.xxhash64("top_category")
    )
    tree = PointTree(
        places.selectExpr("place_key", "kind AS kind_b", *_POINT_COLUMNS),
        key="place_key",
    )
    probes = tree.points.selectExpr("place_key", "kind_b AS kind_a", *_POINT_COLUMNS)
    neighbour_counts = (
        tree.counts_within(probes, ["place_key", "kind_a"], radius_m, by=["kind_b"])
        .withColumn("n_others", F.expr("n_near - int(kind_a = kind_b)"))
        .groupBy("kind_a", "kind_b")
        .agg(
            F.expr("count_if(n_others > 0) AS n_with_neighbour"),
            F.expr("sum(n_others) AS n_pairs"),
        )
    )
    # Top categories are few, so report the full matrix, including pairs that are never co-located.
    category_pairs = (
        places.groupBy("kind", "top_category")
        .count()
        .agg(F.expr("collect_list(struct(kind, top_category, count)) AS kinds"))
        .selectExpr("kinds", "inline(kinds) AS (kind_a, category_a, n_places)")
        .selectExpr("*", "inline(kinds) AS (kind_b, category_b, n_places_b)")
    )
    return (
        category_pairs.join(neighbour_counts, ["kind_a", "kind_b"], "left")
        .fillna(0)
        .withColumn("share", F.expr("n_with_neighbour / n_places"))
        .select(
            "category_a",
            "category_b",
            "n_places",
            "n_with_neighbour",
            "share",
            "n_pairs",
        )
    )


def cluster_districts(
    places: DataFrame, radius_m: float = 100.0, min_places: int = 8
) -> DataFrame:
    """Cluster named places with DBSCAN, returning each one's `role`, `district_id` and `n_near`.

    Core points in a small enough grid cube are all within `radius_m` of each other. Connected
    components therefore runs on a graph of cubes, with a few dozen edges per node regardless of
    density (Gunawan, 2013).
    """
    named_places = places.where(is_not_blank("location_name")).select(
        "place_key", "id", *_POINT_COLUMNS
    )
    tree = PointTree(named_places, key="place_key")
    points_with_counts = materialise(
        tree.points.join(
            tree.counts_within(tree.points, ["place_key"], radius_m), "place_key"
        ).withColumn(
            "cube", F.when(F.col("n_near") >= min_places, clique_cube_id(radius_m))
        )
    )
    core_points = points_with_counts.where("cube IS NOT NULL")
    probes = points_with_counts.where("n_near > 1 OR cube IS NOT NULL").selectExpr(
        "cube AS own_cube",
        "IF(cube IS NULL, place_key, NULL) AS place_key",
        *_POINT_COLUMNS,
    )
    reachable_cubes = materialise(
        tree.counts_within(
            probes, ["own_cube", "place_key"], radius_m, by=["cube"], among=core_points
        )
    )
    cube_labels = materialise(_assign_district_ids(core_points, reachable_cubes))
    border_points = (
        reachable_cubes.where("own_cube IS NULL")
        .join(cube_labels, "cube")
        .groupBy("place_key")
        .agg(F.expr("min(district_id) AS bordered"))
    )
    role_sql = (
        "CASE WHEN cube IS NOT NULL THEN 'core' "
        "WHEN bordered IS NOT NULL THEN 'border' ELSE 'noise' END"
    )
    return (
        points_with_counts.join(cube_labels, "cube", "left")
        .join(border_points, "place_key", "left")
        .selectExpr(
            "id",
            f"{role_sql} AS role",
            "coalesce(district_id, bordered) AS district_id",
            "n_near",
        )
    )


def _assign_district_ids(
    core_points: DataFrame, reachable_cubes: DataFrame
) -> DataFrame:
    """Label each cube of core points with the smallest core point id in its connected component."""
    edges = reachable_cubes.where("own_cube <= cube").selectExpr(
        "own_cube AS a", "cube AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "cube")
    min_ids = core_points.groupBy("cube").agg(F.expr("min(id) AS first_id"))
    cubes = materialise(min_ids.join(components, "cube"))
    district_ids = cubes.groupBy("component").agg(
        F.expr("min(first_id) AS district_id")
    )
    return materialize_and_join(cubes, district_ids, "component").select(
        "cube", "district_id"
    )


def find_spatial_outliers(
    places: DataFrame, min_distance_m: float = 20_000.0, median_multiplier: float = 10.0
) -> DataFrame:
    """Find places that are implausibly far from their city's median point.

    An outlier's distance exceeds both `min_distance_m` and `median_multiplier` times the median
    distance for its city.
    """
    coordinates = places.unpivot(
        ["city_key", "place_key"], _POINT_COLUMNS, "axis", "degrees"
    )
    median_points = (
        lower_medians(coordinates, ["city_key", "axis"], "degrees", "place_key")
        .groupBy("city_key")
        .pivot("axis", _POINT_COLUMNS)
        .max("median")
        .withColumns(geodesy.position("middle_"))
        .drop(*_POINT_COLUMNS)
    )
    distances = materialise(
        materialize_and_join(places, median_points, "city_key")
        .withColumns(geodesy.position())
        .select(
            "place_key",
            "id",
            "city_key",
            geodesy.distance("middle_", "").alias("distance_m"),
        )
    )
    median_distances = lower_medians(distances, ["city_key"], "distance_m", "place_key")
    return (
        materialize_and_join(
            distances.where(f"distance_m > {min_distance_m}D"),
            median_distances,
            "city_key",
        )
        .where(f"distance_m > {median_multiplier}D * median")
        .selectExpr("id", "city_key", "distance_m", "median AS typical_m")
    )
