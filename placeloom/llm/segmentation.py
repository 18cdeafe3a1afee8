"""Word segmentation of concatenated names such as `bestcasinobonus`.

The unigram model is a table and can be arbitrarily large. A join looks up the counts of each
name's substrings, and Viterbi search then runs over that small lattice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.operators.joins import materialize_and_join, prefilter_by_keys
from placeloom.sources.workspace import (
    materialise,
    materialise_with_metrics,
    shuffle_cleanup,
)

# Maximum length of a hostname label. Longer runs of letters are split into several names.
_MAX_NAME_LENGTH = 63

# Minimum probability for entries in `known_words`. The corpus estimate is used if it is higher.
_KNOWN_WORD_PROBABILITY = 1e-5

# An out-of-vocabulary word gets the probability of a word seen once, times this factor per letter.
_UNKNOWN_LETTER_PROBABILITY = 1 / 16


def extract_letter_runs(text: Column | str) -> Column:
    """Return an array of the lowercased runs of letters in `text`."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{_MAX_NAME_LENGTH}}}"), 0
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Build the unigram model `(word, count)` from the `text` column."""
    return (
        texts.select(F.explode(extract_letter_runs("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(
    names: DataFrame, counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return `(name, words)` for each distinct `name`, segmented using the `word_counts` model.

    Names should come from `extract_letter_runs`. `known_words` are treated as words even if they
    are missing from `counts`. Letters that form no word stay together. Ties are broken in favour
    of the segmentation with the longer last word.
    """
    with shuffle_cleanup(counts.sparkSession):
        counts, metrics = materialise_with_metrics(
            counts, n_words="coalesce(sum(count), 0L)"
        )
    n_words = max(metrics["n_words"], 10 / _KNOWN_WORD_PROBABILITY)
    pseudocounts = dict.fromkeys(known_words, _KNOWN_WORD_PROBABILITY * n_words)
    substrings_expr = """explode(array_distinct(flatten(transform(sequence(1, length(name)),
        i -> transform(sequence(1, length(name) - i + 1), n -> substr(name, i, n)))))) AS word"""
    distinct_names = materialise(names.select("name").where("name != ''").distinct())
    lattice = distinct_names.selectExpr("name", substrings_expr)

    @F.udf("array<string>", useArrow=True)
    def segment_name(name, substring_counts):
        adjusted_counts = {
            word: max(count, pseudocounts.get(word, 0))
            for word, count in substring_counts.items()
        }
        return viterbi(name, pseudocounts | adjusted_counts, n_words)

    count_entries_expr = (
        "collect_list(struct(word, count)) FILTER (WHERE count IS NOT NULL)"
    )
    return (
        materialize_and_join(
            lattice, prefilter_by_keys(counts, lattice.select("word")), "word", "left"
        )
        .groupBy("name")
        .agg(F.expr(f"map_from_entries({count_entries_expr}) AS counted"))
        .select("name", segment_name("name", "counted").alias("words"))
    )


def viterbi(name: str, counts: Mapping[str, float], n_words: float) -> list[str]:
    """Return the most probable segmentation of `name` under the unigram model."""

    def log_probability(word: str) -> float:
        count = counts.get(word)
        log_count = (
            math.log(count)
            if count
            else len(word) * math.log(_UNKNOWN_LETTER_PROBABILITY)
        )
        return log_count - math.log(n_words)

    best = [(0.0, [])]
    for end in range(1, len(name) + 1):
        scores = [
            best[start][0] + log_probability(name[start:end]) for start in range(end)
        ]
        start = scores.index(max(scores))
        best.append((scores[start], [*best[start][1], name[start:end]]))
    return best[-1][1]
