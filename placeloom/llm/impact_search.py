"""Exact top-k inner product search over an impact-ordered index (based on Anh and Moffat, 2006).

Vectors are hash-partitioned into shards. Within a shard, each dimension has a posting list split
into segments of equal quantised impact, highest first. A query accumulates the segments of all its
dimensions in descending order of contribution. Unread postings and quantisation error bound the
error of each partial score, and the exact scores of the current top k give a lower bound on the
k-th best score. The search terminates once all but a few candidates are provably below that bound,
then rescores them exactly. Sparse or skewed vectors terminate early, dense ones late.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import concat_ranges
from placeloom.llm.tables import deduplicate_by_id
from placeloom.operators.joins import get_shuffle_partitions
from placeloom.operators.ordering import top_n_per_group
from placeloom.sources.workspace import materialise, materialise_with_metrics

POSTINGS_PER_SHARD = 2**19
QUERIES_PER_BLOCK = 4096

_MAX_IMPACT = 127

# Rounding changes an impact by at most 0.5; the extra margin covers floating-point summation error.
_MAX_ROUNDING_ERROR = 0.51

# Check for early termination each time the contribution threshold drops by this factor.
_THRESHOLD_DECAY = 2.0

# Rescoring this fraction of a shard is cheaper than scanning more postings.
_RESCORE_FRACTION = 1 / 16

_SHARD_SCHEMA = (
    "shard bigint, vec_ids array<bigint>, components array<bigint>, "
    "postings array<int>, impacts array<tinyint>"
)


@dataclass(frozen=True)
class ImpactIndex:
    """A materialised index table with one row per shard, up to `n_shards` rows."""

    shards: DataFrame
    n_shards: int


def quantize_embeddings(embeddings_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `(vec_id, vector)`, quantising each component x of `embedding` to `floor(scale * x)`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return deduplicate_by_id(
        embeddings_df.where(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
        ),
        "vec_id",
    )


def build_index(
    vectors_df: DataFrame, shard_postings: int = POSTINGS_PER_SHARD
) -> ImpactIndex:
    """Index the output of `quantize_embeddings` in shards of about `shard_postings` components."""
    n_postings = vectors_df.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    n_shards = max(math.ceil(n_postings / shard_postings), 1)
    shards_df = (
        vectors_df.selectExpr(
            f"pmod(xxhash64(vec_id), {n_shards}) AS shard", "vec_id", "vector"
        )
        .repartition(
            min(n_shards, get_shuffle_partitions(vectors_df.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(_index_shard, _SHARD_SCHEMA)
    )
    return ImpactIndex(materialise(shards_df), n_shards)


def search_top_k(
    index: ImpactIndex,
    queries_df: DataFrame,
    k: int = 10,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for up to `k` highest inner products per query.

    Queries come from `quantize_embeddings` and never match the vector with their own id. Ties are
    broken by the smaller id. Shorter vectors are zero-padded, and scores are clamped to the
    `bigint` range. Each task searches one shard for about `block_queries` queries.
    """
    queries_df, metrics = materialise_with_metrics(
        queries_df.select("vec_id", "vector"), n="count(*)"
    )
    n_blocks = max(math.ceil(metrics["n"] / block_queries), 1)
    n_tasks = min(
        index.n_shards * n_blocks, get_shuffle_partitions(queries_df.sparkSession)
    )
    query_blocks = queries_df.selectExpr(
        "*",
        f"explode(sequence(0L, {index.n_shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
    )
    shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    query_blocks, shards = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (query_blocks, shards)
    )
    candidates_df = shards.cogroup(query_blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, rank="rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class ShardSearcher:
    """Searches one index shard in memory. `n_read` counts postings scanned across all searches."""

    def __init__(self, shard: pa.Table):
        self._ids, components, postings, impacts = (
            shard[name][0].values.to_numpy()
            for name in ("vec_ids", "components", "postings", "impacts")
        )
        self.n_dimensions = len(components) // len(self._ids)
        self._vectors = components.reshape(-1, self.n_dimensions)
        self._largest = np.abs(components.astype(float)).max()
        self._postings = postings.reshape(self.n_dimensions, -1).astype(np.intp)
        self._impacts = impacts.reshape(self.n_dimensions, -1)
        # `_ends[d, i]` is the end offset of dimension d's segments with absolute impact >= i.
        levels = np.arange(_MAX_IMPACT + 2)
        sort_keys = -abs(self._impacts)
        self._ends = np.array(
            [np.searchsorted(keys, -levels, "right") for keys in sort_keys]
        )
        self._highest = abs(self._impacts[:, 0]).astype(np.int64)
        self.n_read = 0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the shard's top `k` vectors, highest score first."""
        candidates = self._possible_members(query.astype(float), min(k, len(self._ids)))
        if np.abs(query.astype(float)).sum() * self._largest < 2**62:
            scores = self._vectors[candidates] @ query
        else:
            unclamped_scores = self._vectors[candidates].astype(object) @ query.astype(
                object
            )
            scores = np.clip(unclamped_scores, -(2**63), 2**63 - 1).astype(np.int64)
        top_k = np.lexsort((self._ids[candidates], ~scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def _possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        dimensions = np.flatnonzero(query)
        weights = np.abs(query[dimensions])
        max_impacts = self._highest[dimensions]
        partial_scores = np.zeros(len(self._ids))
        cursors = np.zeros(len(dimensions), np.int64)
        threshold = (weights * max_impacts).max(initial=0)
        while True:
            threshold /= _THRESHOLD_DECAY
            min_impacts = np.clip(
                np.ceil(threshold / weights), 1, max_impacts + 1
            ).astype(np.int64)
            ends = self._ends[dimensions, min_impacts]
            self._add_segments(partial_scores, query, dimensions, cursors, ends)
            cursors = ends
            # Maximum difference between a partial score and the true score, in impact units.
            error_bound = weights @ (min_impacts - 1 + _MAX_ROUNDING_ERROR)
            top_k = np.argpartition(-partial_scores, k - 1)[:k]
            lower_bound = (self._vectors[top_k] @ query).min() / _impact_scale(
                self._largest
            )
            candidates = np.flatnonzero(partial_scores + error_bound >= lower_bound)
            if (
                len(candidates) <= max(k, _RESCORE_FRACTION * len(partial_scores))
                or (min_impacts == 1).all()
            ):
                return candidates

    def _add_segments(
        self,
        partial_scores: np.ndarray,
        query: np.ndarray,
        dimensions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        for dimension, start, end in zip(
            dimensions.tolist(), starts.tolist(), ends.tolist()
        ):
            if start < end:
                contributions = query[dimension] * self._impacts[dimension, start:end]
                np.add.at(
                    partial_scores, self._postings[dimension, start:end], contributions
                )
                self.n_read += end - start


def _impact_scale(max_magnitude: float) -> float:
    """Return a shard's quantisation step, given the magnitude of its largest component."""
    return max(max_magnitude / _MAX_IMPACT, 1.0)


def _to_matrix(vectors: pa.ChunkedArray, at_least: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), at_least)), np.int64)
    flat_indices = concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    vectors = _to_matrix(rows["vector"], at_least=1)
    scale = _impact_scale(np.abs(vectors.astype(float)).max())
    impacts = np.rint(vectors.T / scale).astype(np.int8)
    postings = np.argsort(-abs(impacts), axis=1, kind="stable")
    arrays = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "components": vectors,
        "postings": postings.astype(np.int32),
        "impacts": np.take_along_axis(impacts, postings, axis=1),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, a.size], a.ravel())
        for name, a in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if shard.num_rows and queries.num_rows:
        searcher = ShardSearcher(shard)
        vectors = _to_matrix(queries["vector"], searcher.n_dimensions)[
            :, : searcher.n_dimensions
        ]
        for query_id, query in zip(queries["vec_id"].to_numpy(), vectors):
            ids, scores = searcher.search(query, k + 1)
            results.append(
                np.array([np.full(len(ids), query_id), ids, scores])[:, ids != query_id]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
