"""Cluster cities by their top-category distribution using weighted k-means.

K-means is prone to poor local optima, and MLlib runs one initialization per job and ignores weights
when initializing. This implementation runs many restarts together: each pass over the cities
updates all of them and collects only their centroids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.views import category_paths, with_category
from placeloom.session import register_pickle_by_value
from placeloom.sources.workspace import materialise

register_pickle_by_value(__name__)

_NUM_RESTARTS = 48
_CONVERGENCE_TOLERANCE = 0.005
_SQUARED_DISTANCE = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, d) -> s + d)"


def build_city_profiles(catalog: Catalog) -> DataFrame:
    """Return each city's `n_places` and `profile`, its top-category shares ordered by name."""
    names = category_paths(catalog.categories).agg(
        F.expr("sort_array(collect_set(top_category))")
    )
    return (
        with_category(catalog.places, catalog.categories)
        .groupBy("city_key", "top_category")
        .count()
        .groupBy("city_key")
        .agg(
            F.expr("sum(count) AS n_places"),
            F.expr(
                "map_from_entries(collect_list(struct(top_category, count))) AS counts"
            ),
        )
        .join(catalog.cities, "city_key", "left_semi")
        .withColumn("names", names.scalar())
        .selectExpr(
            "city_key",
            "n_places",
            "transform(names, n -> coalesce(counts[n], 0) / n_places) AS profile",
        )
    )


def segment_cities(catalog: Catalog, n_segments: int = 5) -> DataFrame:
    """Return each city's `segment` and its profile's `distance` from the weighted centroid."""
    cities = materialise(build_city_profiles(catalog))
    centroids = json.dumps(_fit_kmeans(cities, n_segments))
    distances_sql = f"transform(from_json('{centroids}', 'array<array<double>>'), centre -> {_SQUARED_DISTANCE})"
    assignments = cities.withColumn("distances", F.expr(distances_sql)).withColumn(
        "segment", F.expr("int(array_position(distances, array_min(distances)) - 1)")
    )
    segment_means = (
        assignments.selectExpr(
            "segment", "n_places", "posexplode(profile) AS (axis, share)"
        )
        .groupBy("segment", "axis")
        .agg(F.expr("sum(n_places * share) / sum(n_places) AS mean"))
        .groupBy("segment")
        .agg(F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
    )
    return assignments.join(F.broadcast(segment_means), "segment").selectExpr(
        "city_key", "n_places", "segment", f"sqrt({_SQUARED_DISTANCE}) AS distance"
    )


def _fit_kmeans(cities: DataFrame, k: int) -> list[list[float]]:
    centroids = _init_centroids(cities, k)
    if not centroids.size:
        return []
    best_cost = np.inf
    while True:
        centroids, costs = _run_lloyd_step(cities, centroids)
        if costs.min() >= best_cost * (1 - _CONVERGENCE_TOLERANCE):
            return centroids[costs.argmin()].tolist()
        best_cost = costs.min()


def _init_centroids(cities: DataFrame, k: int) -> np.ndarray:
    """Sample `k` distinct profiles per restart, weighted by their number of places."""
    uniform_sql = f"(pmod(xxhash64(profile, start), {2**52}) + 1) / {2**52}"
    candidates = (
        cities.groupBy("profile")
        .agg(F.expr("sum(n_places) AS weight"))
        .withColumn("start", F.expr(f"explode(sequence(1, {_NUM_RESTARTS}))"))
        .withColumn("wait", F.expr(f"-ln({uniform_sql}) / weight"))
    )
    seeds = sorted(
        top_n_per_group(candidates, ["start"], ["wait"], k)
        .select("start", "profile")
        .collect()
    )
    profiles = np.array([seed.profile for seed in seeds])
    return profiles.reshape(_NUM_RESTARTS, -1, profiles.shape[1]) if seeds else profiles


def _run_lloyd_step(
    cities: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration per restart; return the new centroids and the old ones' costs."""
    n_restarts, k, n_dims = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_restarts, k, n_dims + 2))
        for batch in batches:
            profiles = batch["profile"].flatten().to_numpy().reshape(-1, n_dims)
            weights = batch["n_places"].to_numpy()
            for restart in range(n_restarts):
                sq_dists = ((profiles[:, None] - centroids[restart]) ** 2).sum(axis=2)
                stats = np.column_stack(
                    [profiles, sq_dists.min(axis=1), np.ones(len(weights))]
                )
                np.add.at(
                    sums[restart], sq_dists.argmin(axis=1), stats * weights[:, None]
                )
        yield pa.RecordBatch.from_arrays(
            [np.arange(sums.size), sums.ravel()], ["slot", "total"]
        )

    totals = (
        cities.mapInArrow(compute_partial_sums, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    sums = np.array([total for _, total in sorted(totals.collect())]).reshape(
        n_restarts, k, n_dims + 2
    )
    weights = sums[..., -1:]
    new_centroids = np.divide(
        sums[..., :n_dims], weights, out=centroids.copy(), where=weights > 0
    )
    return new_centroids, sums[..., n_dims].sum(axis=1)
