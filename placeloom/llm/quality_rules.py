"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Implements "learn then test" (Angelopoulos et al., 2021). The training split of the labelled
documents proposes a sequence of increasingly strict cutoffs. The good documents in the holdout
split then select a candidate for each stratum: the last one whose exact binomial upper bound on
false rejection, across all rules combined, is within the limit. Fixed-sequence testing needs no
correction across candidates, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.quality_signals import text_signals
from placeloom.llm.tables import aggregate_quality_labels
from placeloom.operators.joins import join_table, prefilter_by_keys
from placeloom.sources.workspace import materialise, materialise_with_metrics

# Cutoffs are quantized into this many equal steps. No score can exceed `_DISABLED_CUTOFF`.
_CUTOFF_STEPS = 200
_DISABLED_CUTOFF = _CUTOFF_STEPS + 1

# The training split contains one fold of the good documents and all of the bad ones.
_NUM_FOLDS = 4

# One ratio per candidate: the bad documents a rule must catch for each good one it rejects.
_COST_RATIOS = (512, 128, 32, 8)


@dataclass(frozen=True)
class Rule:
    """Rejects a text if `score`, a SQL expression on `text_signals`, exceeds a cutoff in [0, `top`]."""

    name: str
    score: str
    top: float = 1.0

    def steps(self) -> Column:
        """Return the score quantized to cutoff steps, rounded up, or 0 if it is undefined."""
        steps = f"coalesce(ceil(({self.score}) * {_CUTOFF_STEPS / self.top}D), 0)"
        return F.expr(f"int(greatest(0, least({steps}, {_DISABLED_CUTOFF})))")


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("repeated_windows", "try_divide(n_repeat_words, n_words)"),
    Rule("echoes", "try_divide(n_echo_words, n_words)"),
    Rule("capitals", "try_divide(n_capitals, word_chars)"),
    Rule("digits", "try_divide(n_digits, word_chars)"),
    Rule("long_words", "try_divide(word_chars, n_words)", top=40.0),
)


@dataclass(frozen=True)
class Calibration:
    """Calibration result. `table` has one row per stratum with certified cutoffs.

    Its columns are `stratum`, `cutoffs` (one per rule, in units of `top` / 200), `n_holdout`,
    `n_rejected` (in the holdout) and `risk_bound`, the upper bound on the false rejection rate.
    """

    rules: Sequence[Rule]
    strata: Sequence[str]
    table: DataFrame


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> Calibration:
    """Calibrate cutoffs on all documents that have `labels` (`doc_id`, `quality` 0 or 1).

    With probability `confidence`, simultaneously for all strata, the cutoffs reject at most
    `max_false_rejection` of the good documents that pass the base rules. This assumes the labelled
    documents are a random sample of their stratum. A stratum with too few labels gets no cutoffs.

    Null is treated as its own stratum. Labels containing a null are ignored, duplicate rows count
    once, and a document with conflicting labels is treated as bad.
    """
    doc_labels = materialise(aggregate_quality_labels(labels))
    scored = materialise(
        text_signals(prefilter_by_keys(docs, doc_labels.select("doc_id")), strata)
        .where("NOT base_failed")
        .select(
            "doc_id",
            _stratum_key(strata).alias("stratum"),
            _rule_scores(rules).alias("scores"),
        )
        .distinct()
    )
    labelled = join_table(scored, doc_labels, "doc_id")
    is_holdout = F.expr(f"is_good AND pmod(xxhash64(doc_id), {_NUM_FOLDS}) > 0")
    candidates = _propose_cutoff_sequence(labelled.where(~is_holdout), len(rules))
    table = _certify_cutoffs(
        labelled.where(is_holdout), candidates, max_false_rejection, 1 - confidence
    )
    return Calibration(rules, strata, table)


def apply_rules(
    docs: DataFrame, calibration: Calibration, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `text_signals` for each row, plus `kept`, `failed_rules` and the stratum's `risk_bound`.

    A row is kept unless it fails the base rules, as null and empty texts do, or exceeds a cutoff.
    A score equal to the cutoff passes. Duplicate rows and null ids are evaluated like any other row.
    """
    rules = calibration.rules
    signals = text_signals(docs, [*carry, *calibration.strata])
    cutoff_table = calibration.table.selectExpr(
        "stratum _stratum", "cutoffs _cutoffs", "risk_bound"
    )
    stratified = signals.drop("risk_bound").withColumn(
        "_stratum", _stratum_key(calibration.strata)
    )
    failures = [
        F.when(rule.steps() > F.col("_cutoffs")[i], rule.name)
        for i, rule in enumerate(rules)
    ]
    return (
        join_table(stratified, cutoff_table, "_stratum", "left")
        .withColumn("failed_rules", F.concat_ws(",", *failures))
        .withColumn("kept", F.expr("NOT base_failed AND failed_rules = ''"))
        .drop("_stratum", "_cutoffs")
    )


def binomial_upper_bound(n_events: int, n_trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the event rate at significance `alpha`."""
    if n_events >= n_trials:
        return 1.0
    events = np.arange(n_events + 1)
    log_binom = np.append(0.0, np.cumsum(np.log((n_trials - events[:-1]) / events[1:])))
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_pmf = (
            log_binom
            + events * math.log(rate)
            + (n_trials - events) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def compute_certified_bounds(
    n_rejected: Sequence[int], n_holdout: int, max_risk: float, alpha: float
) -> list[float]:
    """Return the candidates' risk bounds, most lenient first, until one exceeds `max_risk`."""
    bounds = (
        binomial_upper_bound(n_events, n_holdout, alpha) for n_events in n_rejected
    )
    return list(takewhile(lambda bound: bound <= max_risk, bounds))


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.array(*(F.col(column).cast("string") for column in strata)).cast(
        "array<string>"
    )


def _rule_scores(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.steps() for rule in rules))


def _propose_cutoff_sequence(train: DataFrame, n_rules: int) -> list[list[int]]:
    """Return the highest-gain cutoff for each cost ratio and rule, using the median on ties."""
    histogram = np.zeros((2, n_rules, _DISABLED_CUTOFF + 1))
    bins = train.select("is_good", F.posexplode("scores")).groupBy(
        "is_good", "pos", "col"
    )
    for is_good, rule_index, score, count in bins.count().collect():
        histogram[int(is_good), rule_index, score] = count
    bad_above, good_above = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(
        axis=2
    )

    def select_cutoff(gains: np.ndarray) -> int:
        return (
            int(np.median(np.flatnonzero(gains == gains.max())))
            if gains.max() > 0
            else _DISABLED_CUTOFF
        )

    # Add a pseudocount of one rejected good document so that a rule needs evidence to be enabled.
    candidates = [
        [
            select_cutoff(gains)
            for gains in bad_above - cost_ratio * (_NUM_FOLDS * good_above + 1)
        ]
        for cost_ratio in _COST_RATIOS
    ]
    return np.minimum.accumulate(candidates).tolist()


def _certify_cutoffs(
    holdout: DataFrame, candidates: list[list[int]], max_risk: float, alpha: float
) -> DataFrame:
    def count_rejected(cutoffs: list[int]) -> Column:
        exceeds_cutoff = " OR ".join(
            f"scores[{i}] > {cutoff}" for i, cutoff in enumerate(cutoffs)
        )
        return F.count_if(F.expr(exceeds_cutoff))

    stratum_counts, metrics = materialise_with_metrics(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("n_holdout"),
            F.array(*map(count_rejected, candidates)).alias("by_rung"),
        ),
        n_strata="count(*)",
    )
    alpha_per_stratum = alpha / max(metrics["n_strata"], 1)

    @F.udf("struct<cutoffs: array<int>, n_rejected: bigint, risk_bound: double>")
    def select_strictest_certified(n_holdout, rejection_counts):
        bounds = compute_certified_bounds(
            rejection_counts, n_holdout, max_risk, alpha_per_stratum
        )
        return list(zip(candidates, rejection_counts, bounds))[-1] if bounds else None

    return materialise(
        stratum_counts.withColumn(
            "rung", select_strictest_certified("n_holdout", "by_rung")
        )
        .where("rung IS NOT NULL")
        .select(
            "stratum", "rung.cutoffs", "n_holdout", "rung.n_rejected", "rung.risk_bound"
        )
    )
