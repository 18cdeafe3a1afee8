"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

A generative bag-of-n-grams model over hashed unigrams and bigrams is fitted to both the target and
the raw corpus. A document's importance weight is the ratio of its target to its raw likelihood.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample of k documents
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import map_texts, slice_batches, select_with_text, get_texts
from placeloom.llm.tables import aggregate_quality_labels
from placeloom.llm.words import Words, window_hashes
from placeloom.operators.joins import join_table
from placeloom.operators.ordering import with_global_position
from placeloom.session import run_concurrently
from placeloom.sources.workspace import materialise, materialise_with_metrics

N_BUCKETS = 2**16

# Pseudo-counts per bucket, distributed according to the raw model, that smooth the target model.
# Buckets with too little target data then have a neutral effect on a document's weight.
_SMOOTHING_PRIOR = 1.0

_PUNCTUATION_PATTERN = r"([!-/:-@\[-`{-~]+)"


def count_ngrams(docs_df: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents.

    Counting is case-insensitive, and each run of ASCII punctuation is treated as a separate word.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _hash_ngrams(get_texts(batch), n_buckets)[0], minlength=n_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts_df = select_with_text(docs_df, []).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    buckets, totals = partial_counts_df.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), n_buckets)


def compute_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio; all zeros for an empty target."""
    target_counts, raw_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: count_ngrams(target_df, n_buckets),
        lambda: count_ngrams(raw_df, n_buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + _SMOOTHING_PRIOR * n_buckets * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def compute_importance_weights(
    docs_df: DataFrame, log_ratios: np.ndarray, normalized_length: int | None = 512
) -> DataFrame:
    """Return `(doc_id, n_ngrams, log_weight)` per row; the weight is null for texts with no words.

    The magnitude of a log weight grows with text length, so long texts would dominate both ends of
    the ranking. Each weight is therefore computed over the full text and rescaled to
    `normalized_length` n-grams. Pass `None` to disable this normalisation.
    """

    def compute_weights(texts: pa.StringArray) -> list:
        buckets, doc_indices = _hash_ngrams(texts, len(log_ratios))
        n_ngrams = np.bincount(doc_indices, minlength=len(texts))
        log_weights = np.bincount(doc_indices, log_ratios[buckets], len(texts)).astype(
            float
        )
        if normalized_length is not None:
            log_weights *= normalized_length / np.maximum(n_ngrams, 1)
        return [n_ngrams, pa.array(log_weights, mask=n_ngrams == 0)]

    return map_texts(
        docs_df, compute_weights, "n_ngrams bigint, log_weight double", ["doc_id"]
    )


def gumbel_top_k(weights_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`, the 1-based rank `draw`, and a `kept` flag for the top `fraction` of rows.

    The noise is a hash of `doc_id` and `seed`, so it is deterministic across task retries. Rows
    with the same id, including a null one, get the same noise; ties are broken by the smaller id.
    Rows with a null weight rank last and are never kept.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, {int(seed)}L), 12) + 0.5D) / {2**52}"
    )
    gumbel_key = F.expr(f"log_weight - ln(-ln({uniform_expr}))")
    keyed_df = materialise(weights_df.withColumn("gumbel_key", gumbel_key))
    sortable_df = keyed_df.withColumn(
        "_order", F.expr("coalesce(-gumbel_key, double('inf'))")
    )
    ranked_df, n_rows = with_global_position(sortable_df, ["_order", "doc_id"])
    is_sampled = F.expr(
        f"position < {round(fraction * n_rows)} AND gumbel_key IS NOT NULL"
    )
    return ranked_df.withColumns(
        {"draw": F.expr("position + 1"), "kept": is_sampled}
    ).drop("_order", "position")


def resample_by_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    fraction: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Weight and sample `docs_df`, using the documents labelled good as the target corpus.

    Every row is returned, including duplicates. `fraction` defaults to the fraction of good labels.
    Label rows containing a null are ignored; if no labels remain, the default is to keep every
    text with at least one word.
    """
    docs_df = docs_df.select("doc_id", "text")
    doc_labels_df, metrics = materialise_with_metrics(
        aggregate_quality_labels(labels_df),
        good_share="coalesce(avg(int(is_good)), 1D)",
    )
    target_df = join_table(docs_df, doc_labels_df.where("is_good"), "doc_id")
    weights_df = compute_importance_weights(
        docs_df, compute_log_ratios(target_df, docs_df)
    )
    return gumbel_top_k(
        weights_df, metrics["good_share"] if fraction is None else fraction, seed
    )


def _hash_ngrams(
    texts: pa.StringArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each unigram and bigram."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, r" \1 ")
    )
    bigram_starts = words.window_starts(2)
    hashes = np.concatenate(
        [words.hashes, window_hashes(words.hashes, 2)[bigram_starts]]
    )
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    return buckets, np.concatenate([words.owners, words.owners[bigram_starts]])
