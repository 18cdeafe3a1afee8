"""Test the wavelet tree, FM-index and substring deduplication against brute force."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import queries, substring_dedup
from placeloom.llm.fm_index import FMIndex
from placeloom.llm.substring_dedup import remove_repeated_spans
from placeloom.llm.wavelet_tree import WaveletTree
from tests.llm.corpora import random_text, make_documents_df, split_words
from tests.support import assert_same_rows, to_records


def expected_remaining_words(
    texts: dict[int, str], window: int
) -> dict[int, list[str]]:
    seen_ngrams, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def test_deduplication_matches_brute_force(spark, corpus):
    texts, expected = corpus.texts, []
    for doc_id, remaining_words in expected_remaining_words(texts, 20).items():
        n_words = len(split_words(texts[doc_id]))
        digest = sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append((doc_id, n_words, n_words - len(remaining_words), digest))
    result = queries.substring_dedup(spark, corpus.folder).toArrow()
    assert_same_rows(result, expected)
    assert_same_rows(result, corpus.sql(queries.SUBSTRING_DEDUP_SQL))


@pytest.mark.parametrize("window", [6, 20])
def test_handles_skewed_anchors_across_multiple_shards_and_passes(
    spark, without_broadcasts, window
):
    rng = Random(window)
    shared_phrases = [random_text(seed, window * 3 // 4) for seed in range(3)]
    texts = {}
    for doc_id in rng.sample(range(1000), 90):
        parts = [*rng.choices(shared_phrases, k=3), random_text(doc_id + 9, 3)]
        texts[doc_id] = " ".join(rng.sample(parts, 4) + rng.choices("ab", k=25))
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, texts.items()), window, shard_words=1500, fan_in=6
    )
    assert {
        row.doc_id: split_words(row.text) for row in to_records(deduped_df)
    } == expected_remaining_words(texts, window)


def test_handles_whitespace_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "z"), (None, "a b c"), (3, None)]
    rows.append((2, " x\n\na  b c\ty \n"))
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, rows, "start", "spans", "_spans", "words"), window=3
    )
    assert_same_rows(
        deduped_df.selectExpr(
            "doc_id", "text", "n_words", "n_removed", "to_json(spans)"
        ),
        [
            (1, "a b c", 3, 0, "[]"),
            (None, "a b c", 3, 0, "[]"),
            (2, " x\n\ny \n", 5, 3, '[{"start":1,"end":4}]'),
            (3, None, 0, 0, "[]"),
        ],
    )


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    symbols = np.unique(rng.zipf(1.4, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 500)
    ends = rng.integers(0, len(symbols) + 1, 500)
    expected = [
        np.count_nonzero(symbols[:end] == symbol)
        for symbol, end in zip(query_symbols, ends)
    ]
    assert tree.rank(query_symbols, ends)[0].tolist() == expected
    counts = np.bincount(symbols)
    assert tree.bits.size < 1.1 * (counts * np.log2(len(symbols) / counts)).sum()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=14), min_size=1, max_size=6))
def test_matching_statistics_return_longest_previous_match_lengths(passages):
    text, expected = "|".join(passages), []
    for pos in (pos for pos, char in enumerate(text) if char != "|"):
        suffix = text[pos:].partition("|")[0]
        expected.append(
            sum(text.find(suffix[: n + 1]) < pos for n in range(len(suffix)))
        )
    ids = np.unique(list("".join(passages)), return_inverse=True)[1]
    offsets = np.cumsum([0, *map(len, passages)])
    assert FMIndex(ids, offsets).matching_statistics(ids, offsets).tolist() == expected


def test_periodic_texts_keep_first_period_without_data_explosion(spark, monkeypatch):
    def search_spy(passages_df, *args):
        searched_word_counts.append(
            passages_df.selectExpr("sum(size(split(text, ' ')))").first()[0]
        )
        return original_search(passages_df, *args)

    searched_word_counts = []
    original_search = substring_dedup._searched
    monkeypatch.setattr(substring_dedup, "_searched", search_spy)
    doc_specs = list(
        enumerate([(1, 200_000), (1, 21), (2, 22), (3, 500), (7, 90), (13, 90)])
    )
    rows = [
        (i, " ".join(f"w{i}-{pos % period}" for pos in range(n)))
        for i, (period, n) in doc_specs
    ]
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, rows), carry=["doc_id", "text"]
    )
    expected = [(i, n - period) for i, (period, n) in doc_specs]
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), expected)
    assert sum(searched_word_counts) < 2 * sum(n for _, (_, n) in doc_specs)
