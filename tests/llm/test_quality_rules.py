"""Test quality metrics against a reference implementation, and the cutoffs' risk bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.quality_rules import (
    RULES,
    apply_rules,
    binomial_upper_bound,
    calibrate,
    compute_certified_bounds,
)
from tests.llm.corpora import random_text, make_documents_df, split_words
from tests.support import assert_same_rows, make_df, to_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return random_text(seed, 50).replace(" ", "# ", n_symbols)


def test_quality_metrics_match_reference(spark, corpus):
    result = queries.quality_rules(spark, corpus.folder).toArrow()
    expected = [
        (i, *expected_quality_metrics(text)) for i, text in corpus.texts.items()
    ]
    assert_same_rows(result.select(range(7)), expected)
    assert not any(
        row.kept is None or row.kept and row.base_failed for row in to_records(result)
    )


@pytest.mark.parametrize(
    ("n_events", "n_trials"), [(0, 1), (0, 59), (3, 40), (50, 1000)]
)
def test_upper_bound_inverts_binomial_cdf(n_events, n_trials):
    rate = binomial_upper_bound(n_events, n_trials, 0.01)
    probabilities = (
        math.comb(n_trials, k) * rate**k * (1 - rate) ** (n_trials - k)
        for k in range(n_events + 1)
    )
    assert sum(probabilities) == pytest.approx(0.01)
    assert binomial_upper_bound(n_trials, n_trials, 0.01) == 1


def test_false_certification_rate_is_bounded_just_above_risk_limit():
    true_risks = [0.001, 0.01, 0.051, 0.052]
    holdouts = np.random.default_rng(1).random((400, 500, 1)) < true_risks
    level_counts = Counter(
        len(compute_certified_bounds(holdout.sum(axis=0), 500, 0.05, 0.1))
        for holdout in holdouts
    )
    assert 0 < level_counts[3] + level_counts[4] <= 0.1 * len(holdouts)
    assert level_counts[0] + level_counts[1] == 0


def test_each_stratum_uses_only_cutoffs_certified_on_its_holdout(spark):
    # The texts are synthetic, with symbols injected deliberately.
    doc_counts = {
        ("en", 0, 1): 400,
        (None, 0, 1): 400,
        ("rare", 0, 1): 12,
        ("code", 0, 1): 160,
        ("code", 20, 1): 20,
        **{(lang, 15, 0): 250 for lang in ("en", None, "rare", "code")},
        **{(lang, 45, 0): 250 for lang in ("en", None, "rare", "code")},
    }
    doc_specs = list(enumerate(Counter(doc_counts).elements()))
    rows = [
        (i, make_text_with_symbols(i, n_symbols), lang)
        for i, (lang, n_symbols, _) in doc_specs
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, lang string", rows)
    calibration = calibrate(
        docs_df, make_df(spark, LABELS_SCHEMA, [(i, spec[2]) for i, spec in doc_specs])
    )

    decisions = {
        (r.lang, r.n_symbols, r.kept)
        for r in to_records(apply_rules(docs_df, calibration))
    }
    assert {(lang, n_symbols) for lang, n_symbols, kept in decisions if not kept} == {
        ("en", 15),
        ("en", 45),
        (None, 15),
        (None, 45),
        ("code", 45),
    }
    certified_rows = to_records(calibration.table)
    assert {row.stratum[0] for row in certified_rows} == {"en", None, "code"}
    for row in certified_rows:
        assert len(row.cutoffs) == len(RULES) and row.n_rejected == 0
        assert row.risk_bound == pytest.approx(1 - (0.05 / 4) ** (1 / row.n_holdout))


def test_calibrated_rules_generalize_to_unseen_documents(spark, prose):
    labels = {row.doc_id: row.quality for row in prose.rows("labels")}
    docs_df = spark.read.parquet(f"{prose.folder}/documents.parquet")
    train_labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, quality) for i, quality in labels.items() if i % 4]
    )
    result_rows = to_records(
        apply_rules(docs_df, calibrate(docs_df, train_labels_df, strata=()))
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in result_rows
        if row.doc_id % 4 == 0 and row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, random_text(1, 30)),
        (1, random_text(1, 30)),
        (None, random_text(2, 30)),
        (2, None),
    ]
    docs_df = make_documents_df(
        spark, rows, "lang", "kept", "n_words", "scores", "risk_bound", "a.b"
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(1, 1), (1, 1), (1, 0), (None, 1), (2, None)]
    )
    result_df = apply_rules(
        docs_df, calibrate(docs_df, labels_df), carry=["kept", "n_words", "risk_bound"]
    )
    expected = [(1, 30, True), (1, 30, True), (None, 30, True), (2, 0, False)]
    assert_same_rows(result_df.select("doc_id", "n_words", "kept"), expected)
