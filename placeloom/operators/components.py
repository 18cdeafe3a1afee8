"""Connected components by iterative contraction (based on Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.session import register_pickle_by_value
from placeloom.sources.workspace import materialise, materialise_with_metrics

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in undirected `(a, b)` edges with `bigint` ids.

    In each iteration, every task merges the nodes connected within its own edge batches, and the
    edges are relabelled with the merged nodes. A node merges with at least its best-ranked
    neighbour, and ranks are rehashed every iteration, so the iteration count is logarithmic in the
    size of the largest component, even for a long chain. Each component is identified by one of its
    node ids.
    """
    mappings = []
    for iteration in count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        mapping = materialise(
            symmetric_edges.hint("rebalance", "a")
            .sortWithinPartitions("a")
            .selectExpr(
                "a",
                "b",
                f"xxhash64(a, {iteration}) AS rank_a",
                f"xxhash64(b, {iteration}) AS rank_b",
            )
            .mapInArrow(
                _merge_within_batches, "node bigint, component bigint, rank bigint"
            )
            .groupBy("node")
            .agg(F.expr("min_by(component, rank) AS component"))
        )
        mappings.append(mapping)
        edges, metrics = materialise_with_metrics(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
            n_edges="count(*)",
        )
        if not metrics["n_edges"]:
            break

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = previous_mapping.join(
            final_labels, "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each `a` to the minimum-rank node connected to it within the same batch."""
    for batch in batches:
        a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_idx]
        order = np.argsort(ranks)
        nodes = nodes[order]
        ranks = ranks[order]
        endpoints = np.argsort(order)[endpoints]
        src = endpoints[: len(a)]
        dst = endpoints[len(a) :]

        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            src_roots, dst_roots = parent[src], parent[dst]
            np.minimum.at(
                parent,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]

        unique_src = np.unique(src)
        columns = [
            nodes[unique_src],
            nodes[parent[unique_src]],
            ranks[parent[unique_src]],
        ]
        yield pa.RecordBatch.from_arrays(columns, ["node", "component", "rank"])
