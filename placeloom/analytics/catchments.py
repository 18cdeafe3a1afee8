"""Catchment analysis around user-supplied `centres`, each with an id, a point and a `radius_m`."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.geodesy import SHORT_RANGE_M, is_valid_point
from placeloom.functions.text import is_not_blank, match_form
from placeloom.operators.circle_join import circle_join, build_site_circles
from placeloom.operators.dimensions import named_tags
from placeloom.operators.filters import filter_by_text
from placeloom.operators.joins import join_table, materialize_and_join
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.point_tree import PointTree
from placeloom.operators.views import with_category
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise, materialise_with_metrics

_POINT_COLUMNS = ["latitude", "longitude"]
_CIRCLE_COLUMNS = ["centre_latitude", "centre_longitude", "radius_m"]
_CUTOFF_FACTOR = 8

# With this tolerance and radius multiplier, an approximate count is an upper bound on the true one.
_BOUND_TOLERANCE, _BOUND_WIDENING = 0.04, 1.05


def find_places_within_radius(
    centres: DataFrame, places: DataFrame, *columns: str
) -> DataFrame:
    """Return `centre_id`, `columns` and `distance_m` for all places within each centre's radius."""
    pairs = circle_join(
        build_site_circles(centres), places.select(*columns, *_POINT_COLUMNS)
    )
    return pairs.select("centre_id", *columns, "distance_m")


def filter_places_by_tags(
    catalog: Catalog, top_category: str, tags: Sequence[str]
) -> DataFrame:
    """Return the places that have all of the given tags within one top category."""
    required_tags = F.array_distinct(F.transform(F.lit(list(tags)), match_form))
    tag_keys = filter_by_text(named_tags(catalog), root=top_category).where(
        F.array_contains(required_tags, match_form("name"))
    )
    matching_places = (
        join_table(catalog.place_tags, tag_keys, "tag_key")
        .groupBy("place_key")
        .agg(F.count_distinct("tag_form").alias("n_carried"))
        .where(F.col("n_carried") == F.size(required_tags))
    )
    return repartition_if_small(catalog.places).join(
        matching_places, "place_key", "left_semi"
    )


def find_k_nearest_places(
    centres: DataFrame, places: DataFrame, k: int = 5
) -> DataFrame:
    """Return the `k` nearest named places to each centre with a valid point, at any distance."""
    named_places = places.where(is_not_blank("location_name")).select(
        "id", *_POINT_COLUMNS
    )
    tree = PointTree(top_n_per_group(named_places, _POINT_COLUMNS, ["id"], k), key="id")
    return tree.nearest(centres.where(is_valid_point()), "centre_id", k).select(
        "centre_id", "nearness", "id", "distance_m"
    )


def estimate_place_counts(
    centres: DataFrame, places: DataFrame, tolerance: float = 0.04
) -> DataFrame:
    """Estimate the number of places within each centre's radius without enumerating them.

    Only places whose distance is within `tolerance` of the radius may be misclassified. The margin
    is slightly wider near the antipode.
    """
    circles = build_site_circles(centres).toDF("centre_id", *_POINT_COLUMNS, "radius_m")
    tree = PointTree(places.select("place_key", *_POINT_COLUMNS), key="place_key")
    counts = tree.counts_within(circles, ["centre_id"], "radius_m", tolerance=tolerance)
    return circles.join(counts, "centre_id", "left").selectExpr(
        "centre_id", "radius_m", "coalesce(n_near, 0) AS n_estimate"
    )


def _deduplicate_circles(circles: DataFrame) -> DataFrame:
    return circles.groupBy(_CIRCLE_COLUMNS).agg(F.expr("min(centre_id) AS centre_id"))


def compute_category_mix(centres: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute place and brand counts, share and nearest distance per centre and top category.

    Before the spatial join, circles are deduplicated and places with the same point, top category
    and brand are pre-aggregated into one weighted row.
    """
    circles = build_site_circles(centres)
    place_counts = materialise(
        with_category(catalog.places, catalog.categories)
        .groupBy(*_POINT_COLUMNS, "top_category", "brand_key")
        .count()
    )
    category_mix = (
        circle_join(_deduplicate_circles(circles), repartition_if_small(place_counts))
        .groupBy(*_CIRCLE_COLUMNS, "top_category")
        .agg(
            F.expr("sum(count) AS n_places"),
            F.expr("count(DISTINCT brand_key) AS n_brands"),
            F.expr("min(distance_m) AS nearest_m"),
        )
        .withColumn(
            "share",
            F.expr(
                f"n_places / sum(n_places) OVER (PARTITION BY {', '.join(_CIRCLE_COLUMNS)})"
            ),
        )
    )
    return materialize_and_join(circles, category_mix, _CIRCLE_COLUMNS).select(
        "centre_id", "top_category", "n_places", "n_brands", "share", "nearest_m"
    )


def select_sites_greedily(
    centres: DataFrame, places: DataFrame, n_sites: int = 10
) -> DataFrame:
    """Select up to `n_sites` centres by greedy maximum coverage of places.

    A centre's marginal gain never exceeds its total coverage, so only centres whose upper bound is
    at least `cutoff` are candidates. The cutoff is lowered when the best gain falls below it. The
    result matches the plain greedy algorithm, but only the candidates are joined to their places.
    """
    points = places.groupBy(_POINT_COLUMNS).agg(
        F.expr("min(place_key) AS spot"), F.expr("count(*) AS n")
    )
    points = repartition_if_small(materialise(points))
    circles, metrics = materialise_with_metrics(
        _with_coverage_bounds(
            materialise(_deduplicate_circles(build_site_circles(centres))), points
        ),
        most="coalesce(max(n_at_most), 0L)",
    )
    selected_sites: list[dict[str, int]] = []
    cutoff = metrics["most"] + 1
    while cutoff > 1 and len(selected_sites) < n_sites:
        cutoff = max(1, cutoff // _CUTOFF_FACTOR)
        pairs = circle_join(circles.where(f"n_at_most >= {cutoff}"), points)
        coverage = materialise(pairs.select("centre_id", "spot", "n"))
        while len(selected_sites) < n_sites:
            best_site = _find_best_next_site(
                coverage, [site["centre_id"] for site in selected_sites]
            )
            if best_site is None or best_site.n_added < cutoff:
                break
            n_total = (
                sum(site["n_added"] for site in selected_sites) + best_site.n_added
            )
            selected_sites.append(
                {
                    "pick_no": len(selected_sites) + 1,
                    **best_site.asDict(),
                    "n_total": n_total,
                }
            )
    int64_fields = [
        (name, pa.int64()) for name in ("centre_id", "n_reached", "n_added", "n_total")
    ]
    table = pa.Table.from_pylist(
        selected_sites, pa.schema([("pick_no", pa.int32()), *int64_fields])
    )
    return places.sparkSession.createDataFrame(table)


def _with_coverage_bounds(circles: DataFrame, points: DataFrame) -> DataFrame:
    """Return the circles that may contain a place, with a place count upper bound, `n_at_most`.

    The bound is computed without enumerating the places.
    """
    tree = PointTree(points.withColumnRenamed("n", "weight"), key="spot")
    widened_radius_sql = f"{_BOUND_WIDENING}D * radius_m"
    is_short_range = F.expr(widened_radius_sql) <= SHORT_RANGE_M
    probes = circles.where(is_short_range).selectExpr(
        "*",
        *(f"centre_{axis} AS {axis}" for axis in _POINT_COLUMNS),
        f"{widened_radius_sql} AS wider_m",
    )
    short_range_bounds = tree.counts_within(
        probes, circles.columns, "wider_m", tolerance=_BOUND_TOLERANCE
    )
    n_places = points.selectExpr("coalesce(sum(n), 0L)").first()[0]
    long_range_bounds = circles.where(~is_short_range).withColumn(
        "n_near", F.lit(n_places)
    )
    return short_range_bounds.unionByName(long_range_bounds).withColumnRenamed(
        "n_near", "n_at_most"
    )


def _find_best_next_site(coverage: DataFrame, selected_ids: list[int]) -> Row | None:
    covered_points = coverage.where(F.col("centre_id").isin(selected_ids)).selectExpr(
        "spot", "true AS is_taken"
    )
    return (
        coverage.join(covered_points.distinct(), "spot", "left")
        .groupBy("centre_id")
        .agg(
            F.expr("sum(n) AS n_reached"), F.expr("sum(IF(is_taken, 0, n)) AS n_added")
        )
        .orderBy(F.desc("n_added"), "centre_id")
        .first()
    )
