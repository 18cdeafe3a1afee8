"""Detect likely duplicate places stored under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.grids import clique_cube_id
from placeloom.operators.components import connected_components
from placeloom.operators.joins import materialize_and_join
from placeloom.operators.point_tree import PointTree
from placeloom.operators.similar_names import MatchThresholds, build_listings
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise


def find_duplicate_pairs(
    places: DataFrame, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return each matching pair once, smaller id first, with `name_edits` and `distance_m`."""
    listings = build_listings(repartition_if_small(places), "id")
    return (
        thresholds.pairs(listings, listings)
        .where("id < right_id")
        .selectExpr("id AS id_a", "right_id AS id_b", "name_edits", "distance_m")
    )


def find_duplicate_clusters(
    places: DataFrame, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Cluster places linked transitively by `find_duplicate_pairs`.

    Each member is returned with its cluster's `survivor_id` and `group_size`.
    """
    return find_duplicate_clusters_with_keys(places, thresholds).select(
        "id", "survivor_id", "group_size"
    )


def find_duplicate_clusters_with_keys(
    places: DataFrame, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return the result of `find_duplicate_clusters` plus `place_key` and `survivor_key`.

    Individual pairs are never enumerated. Listings with the same name in a small enough grid cube
    all match each other, so they collapse into one graph node and edges are built between nodes.
    """
    listings = build_listings(repartition_if_small(places), "place_key", "id")
    candidates = materialise(
        thresholds.nearby_names(listings, listings)
        .where("name != other_name OR n_other > 1")
        .withColumn("cube", clique_cube_id(thresholds.radius_m))
    )
    nodes = candidates.groupBy("name", "cube").agg(F.expr("min(place_key) AS a"))
    candidates = materialize_and_join(candidates, nodes, ["name", "cube"])
    point_columns = ["latitude", "longitude"]
    tree = PointTree(
        candidates.selectExpr(
            "place_key", "id", "a AS b", "xxhash64(name) AS scope", *point_columns
        ).distinct(),
        key="place_key",
    )
    probes = candidates.selectExpr(
        "a", "xxhash64(other_name) AS scope", *point_columns
    ).distinct()
    components = connected_components(
        tree.counts_within(probes, ["a"], thresholds.radius_m, by=["b"])
    )
    members = materialize_and_join(
        tree.points.selectExpr("place_key", "id", "b AS node"), components, "node"
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(id) AS survivor_id"),
        F.expr("min_by(place_key, struct(id, place_key)) AS survivor_key"),
        F.expr("count(*) AS group_size"),
    )
    duplicates = materialize_and_join(
        members, clusters.where("group_size > 1"), "component", counted="group_size"
    )
    return duplicates.drop("component", "node")
