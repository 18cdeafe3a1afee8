"""Simplify footprints with the Douglas-Peucker algorithm (Douglas and Peucker, 1973)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.wkt import (
    MEMBERS_TYPE,
    is_polygonal,
    position_count,
    polygon_to_wkt,
)
from placeloom.operators.geometry_columns import with_shape
from placeloom.session import register_pickle_by_value
from placeloom.sources.tables import repartition_if_small

register_pickle_by_value(__name__)

_MIN_RING_POSITIONS = 4


def simplify_footprints(places_df: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Simplify each non-empty polygonal footprint, returning `id`, `n_before`, `n_after` and `wkt`.

    Every dropped position is within `tolerance` degrees of the edge that replaces it, and every
    ring keeps at least four positions. Spark has no built-in for the recursion, so it runs in an
    Arrow UDF.
    """

    @F.arrow_udf(MEMBERS_TYPE)
    def simplify_udf(shapes: pa.Array) -> pa.Array:
        members = shapes.flatten()
        rings = members.flatten()
        positions = rings.flatten()
        points = positions.field("x").to_numpy() + 1j * positions.field("y").to_numpy()
        ring_offsets = _offsets(rings)
        keep_mask = _douglas_peucker_mask(points, ring_offsets, tolerance)
        simplified_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[ring_offsets]
        simplified_rings = pa.ListArray.from_arrays(
            simplified_offsets, positions.filter(keep_mask)
        )
        return pa.ListArray.from_arrays(
            _offsets(shapes),
            pa.ListArray.from_arrays(_offsets(members), simplified_rings),
        )

    return (
        with_shape(repartition_if_small(places_df), "footprint")
        .where(is_polygonal("shape"))
        .withColumn("thin", F.struct(simplify_udf("shape.members").alias("members")))
        .select(
            "id",
            position_count("shape").alias("n_before"),
            position_count("thin").alias("n_after"),
            polygon_to_wkt("shape.kind", "thin.members").alias("wkt"),
        )
    )


def _offsets(list_array: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(list_array.value_lengths().to_numpy())])


def _douglas_peucker_mask(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Points are encoded as complex numbers.

    Each iteration processes one recursion level for all rings at once.
    """
    ring_ids = np.repeat(np.arange(len(ring_offsets) - 1), np.diff(ring_offsets))
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        kept_idx = np.flatnonzero(keep_mask)
        edge_ids = np.searchsorted(kept_idx, pending_idx)
        start = points[kept_idx[edge_ids - 1]]
        edge_vec = points[kept_idx[edge_ids]] - start
        point_vec = points[pending_idx] - start
        projection = np.divide(
            point_vec, edge_vec, out=np.zeros_like(point_vec), where=edge_vec != 0
        ).real
        distances = np.abs(point_vec - projection.clip(0, 1) * edge_vec)

        farthest_per_edge = _argmax_per_group(distances, edge_ids)
        farthest_per_ring = _argmax_per_group(distances, ring_ids[pending_idx])
        needs_more_points = np.bincount(ring_ids[kept_idx]) < _MIN_RING_POSITIONS
        added_idx = pending_idx[
            np.union1d(
                farthest_per_edge[distances[farthest_per_edge] > tolerance],
                farthest_per_ring[
                    needs_more_points[ring_ids[pending_idx[farthest_per_ring]]]
                ],
            )
        ]
        keep_mask[added_idx] = True
        pending_idx = pending_idx[
            ~keep_mask[pending_idx]
            & np.isin(ring_ids[pending_idx], ring_ids[added_idx])
        ]
    return keep_mask


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    order = np.lexsort((-values, groups))
    return order[np.flatnonzero(np.diff(groups[order], prepend=-1))]
