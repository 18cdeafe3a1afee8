"""Test score-at-a-time search against exhaustive scoring."""

import numpy as np
import pyarrow as pa
import pytest

from placeloom.llm import queries
from placeloom.llm.impact_search import (
    ShardSearcher,
    build_index,
    quantize_embeddings,
    search_top_k,
)
from tests.support import assert_same_rows


def make_vectors_df(spark, rows, **extra_columns):
    ids, embeddings = zip(*rows)
    columns = {
        "vec_id": ids,
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
        **extra_columns,
    }
    return quantize_embeddings(spark.createDataFrame(pa.table(columns)), scale=1)


def test_top_k_matches_exhaustive_scoring(spark, corpus):
    expected = corpus.sql(queries.TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(queries.top_inner_products(spark, corpus.folder), expected)


@pytest.mark.parametrize("spread", [2, 5000])
def test_search_across_shards_and_query_blocks_with_duplicate_vectors(spark, spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread + 1, (900, 12))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, shard_postings=3000)
    expected = []
    for query_id in range(0, 900, 20):
        ranked = sorted(
            (-score, i) for i, score in enumerate((matrix @ matrix[query_id]).tolist())
        )
        neighbors = [(i, -score) for score, i in ranked if i != query_id]
        expected += [
            (query_id, rank, *neighbor)
            for rank, neighbor in enumerate(neighbors[:7], 1)
        ]
    assert_same_rows(
        search_top_k(index, vectors_df.where("vec_id % 20 = 0"), 7, block_queries=16),
        expected,
    )


def test_search_terminates_early_on_heavy_tailed_vectors(spark):
    matrix = np.floor(
        np.random.default_rng(1).standard_normal((4000, 16)) ** 3 * 50
    ).astype(int)
    index = build_index(make_vectors_df(spark, enumerate(matrix.tolist())))
    searcher = ShardSearcher(index.shards.toArrow())
    for query in matrix[:20]:
        assert (
            searcher.search(query, 5)[1].tolist()
            == sorted(matrix @ query, reverse=True)[:5]
        )
    assert searcher.n_read < 20 * matrix.size / 4


def test_results_stay_exact_when_outlier_coarsens_impact_quantization(spark):
    matrix = np.random.default_rng(2).integers(-300, 300, (500, 8))
    matrix[0] *= 100
    index = build_index(make_vectors_df(spark, enumerate(matrix.tolist())))
    searcher = ShardSearcher(index.shards.toArrow())
    for query in [*matrix[:50], *-matrix[:50], 0 * matrix[0]]:
        expected_ids = np.argsort(-matrix @ query, kind="stable")[:5]
        assert searcher.search(query, 5)[0].tolist() == expected_ids.tolist()


def test_handles_duplicate_rows_null_ids_score_overflow_and_column_collisions(spark):
    rows = [
        (1, [4e9, 1]),
        (1, [4e9, 1]),
        (None, [9, 9]),
        (2, [4e9]),
        (3, [0, 2, 5]),
        (4, None),
    ]
    vectors_df = make_vectors_df(
        spark, rows, score=[0] * 6, vector=[0] * 6, shard=[0] * 6
    )
    result_df = search_top_k(build_index(vectors_df), vectors_df.where("vec_id = 1"))
    assert_same_rows(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2)])
