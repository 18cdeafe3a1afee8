"""Suggest parents for unlinked places based on the venue footprints that contain them.

A *venue* is another place's parent. A place cannot be assigned itself or its own child, so each
venue is excluded for at most one unlinked place: its *owner*, which is its parent if it has one and
otherwise the venue itself. Keeping the best venues of two distinct owners is therefore enough for
all places at a point. Points and footprints are deduplicated before the spatial join to avoid
row explosion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import hash_key
from placeloom.operators.joins import materialize_and_join
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.shape_join import containment_join, with_bounding_box
from placeloom.session import run_concurrently
from placeloom.sources.workspace import materialise

_POINT_COLUMNS = ["x", "y"]


def suggest_parents(places: DataFrame) -> DataFrame:
    """Return the smallest venue covering each unlinked place, and the number of candidates."""
    children = places.where("parent_key != place_key")
    parent_keys = children.selectExpr("parent_key AS place_key").distinct()
    venues = materialise(places.join(parent_keys, "place_key", "left_semi"))
    existing_parents = venues.selectExpr("place_key AS parent_key", "true AS is_linked")
    without_parent = (
        places.where("NOT parent_key <=> place_key")
        .join(existing_parents, "parent_key", "left_anti")
        .selectExpr("place_key", "id", "longitude AS x", "latitude AS y")
    )
    unlinked, venue_groups = run_concurrently(
        places.sparkSession,
        lambda: materialise(without_parent),
        lambda: materialise(
            _aggregate_by_footprint_and_owner(
                venues.join(existing_parents, "parent_key", "left")
            )
        ),
    )

    footprints = venue_groups.groupBy("digest", "wkt").agg(
        F.expr("sum(n_owned) AS n_venues")
    )
    containment_pairs = materialise(
        containment_join(footprints, unlinked.select(_POINT_COLUMNS).distinct())
    )
    excluded_counts = (
        venue_groups.join(unlinked, F.expr("owner = place_key"))
        .join(containment_pairs, ["digest", *_POINT_COLUMNS], "left_semi")
        .groupBy("place_key")
        .agg(F.expr("sum(n_owned) AS n_barred"))
    )
    return (
        materialize_and_join(
            unlinked,
            _rank_venues_per_point(containment_pairs, venue_groups),
            _POINT_COLUMNS,
        )
        .join(excluded_counts, "place_key", "left")
        .selectExpr(
            "id",
            "get(filter(leaders, v -> v.owner != place_key), 0).best.id AS suggested_parent_id",
            "n_covering - coalesce(n_barred, 0) AS n_candidates",
        )
        .where("n_candidates > 0")
    )


def _aggregate_by_footprint_and_owner(venues: DataFrame) -> DataFrame:
    """Count venues per footprint and owner, and pick the `best` by bounding box area, then id."""
    bbox_area_sql = "(box.xmax - box.xmin) * (box.ymax - box.ymin)"
    return (
        with_bounding_box(venues)
        .withColumnRenamed("footprint", "wkt")
        .groupBy("wkt", F.expr("IF(is_linked, parent_key, place_key) AS owner"))
        .agg(
            F.expr("count(*) AS n_owned"),
            F.expr(f"min(struct({bbox_area_sql} AS size, id)) AS best"),
        )
        .withColumn("digest", hash_key("wkt"))
    )


def _rank_venues_per_point(
    containment_pairs: DataFrame, venue_groups: DataFrame
) -> DataFrame:
    """Count the venues covering each point and keep the best venue of each of the top two owners."""
    top_per_footprint = top_n_per_group(
        venue_groups.drop("wkt"), ["digest"], ["best"], n=2
    )
    best_per_owner = (
        materialize_and_join(containment_pairs, top_per_footprint, "digest")
        .groupBy(*_POINT_COLUMNS, "owner")
        .agg(F.expr("min(best) AS best"))
    )
    return (
        top_n_per_group(best_per_owner, _POINT_COLUMNS, ["best"], n=2)
        .groupBy(_POINT_COLUMNS)
        .agg(F.expr("sort_array(collect_list(struct(best, owner))) AS leaders"))
        .join(
            containment_pairs.groupBy(_POINT_COLUMNS).agg(
                F.expr("sum(n_venues) AS n_covering")
            ),
            _POINT_COLUMNS,
        )
    )
