"""Test importance weights against exact n-gram models, and Gumbel top-k sampling by weight."""

import math
from collections import Counter

import pytest

from placeloom.llm import queries
from placeloom.llm.importance_resampling import (
    N_BUCKETS,
    gumbel_top_k,
    compute_importance_weights,
    compute_log_ratios,
    resample_by_labels,
)
from tests.llm.corpora import make_documents_df, split_words
from tests.support import assert_same_rows, make_df, to_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def extract_ngrams(text: str) -> list:
    words = text.lower().replace(",", " , ").split()
    return [*words, *zip(words, words[1:])]


def test_ranks_each_document_once_and_keeps_top_k(spark, corpus):
    rows = to_records(queries.importance_resampling(spark, corpus.folder))
    rows.sort(key=lambda row: row.draw)
    texts = corpus.texts
    assert [row.draw for row in rows] == list(range(1, len(texts) + 1))
    gumbel_keys = [row.gumbel_key for row in rows if split_words(texts[row.doc_id])]
    assert gumbel_keys == sorted(gumbel_keys, reverse=True)
    labels = [
        label.quality for label in corpus.rows("labels") if label.quality is not None
    ]
    n_kept = min(round(len(rows) * sum(labels) / max(len(labels), 1)), len(gumbel_keys))
    assert [row.kept for row in rows] == [True] * n_kept + [False] * (
        len(rows) - n_kept
    )


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    texts = [
        "The cat sat, the cat slept " * 500,
        "buy now buy now " * 500,
        "the cat, now",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(n for text in texts for n in extract_ngrams(text))

    def log_ratio(ngram) -> float:
        raw_probability = (raw_counts[ngram] + 1) / (raw_counts.total() + N_BUCKETS)
        return math.log(
            (target_counts[ngram] / raw_probability + N_BUCKETS)
            / (target_counts.total() + N_BUCKETS)
        )

    weights_df = compute_importance_weights(
        docs_df, compute_log_ratios(docs_df.where("doc_id = 0"), docs_df), None
    )
    expected = [
        (i, len(extract_ngrams(t)), sum(map(log_ratio, extract_ngrams(t))))
        for i, t in enumerate(texts)
    ]
    assert_same_rows(weights_df, expected)


def test_sampling_is_proportional_to_weight_and_deterministic(spark):
    weights_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
    )
    sampled_ids = {
        row.doc_id for row in to_records(gumbel_top_k(weights_df, 0.03).where("kept"))
    }
    assert len(sampled_ids) == 1800
    assert sum(doc_id % 2 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.75, abs=0.04)
    resampled_df = gumbel_top_k(weights_df.repartition(3), 0.03).where("kept")
    assert {row.doc_id for row in to_records(resampled_df)} == sampled_ids


def test_selection_agrees_with_holdout_labels(spark, prose):
    labels = {row.doc_id: row.quality for row in prose.rows("labels")}
    docs_df = spark.read.parquet(f"{prose.folder}/documents.parquet")
    train_labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, quality) for i, quality in labels.items() if i % 3]
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in to_records(resample_by_labels(docs_df, train_labels_df))
        if row.doc_id % 3 == 0 and row.doc_id in labels
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_handles_duplicate_rows_null_ids_missing_labels_and_column_collisions(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, " ")]
    docs_df = make_documents_df(
        spark, rows, "kept", "log_weight", "position", "is_good"
    )
    result_df = resample_by_labels(
        docs_df, make_df(spark, LABELS_SCHEMA, [(None, 1), (1, None)])
    )
    assert_same_rows(
        result_df.select("doc_id", "log_weight", "kept"),
        [
            (1, 0.0, True),
            (1, 0.0, True),
            (None, 0.0, True),
            (2, None, False),
            (3, None, False),
        ],
    )
