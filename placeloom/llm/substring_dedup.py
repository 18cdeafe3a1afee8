"""Exact substring deduplication across a corpus, using one FM-index per shard.

Streaming every document through every shard would take quadratic time. Instead, text is sharded by
content so that identical word windows are always compared:

1. Each window has an *anchor*, its word n-gram with the smallest hash (a minimizer; Roberts et
   al., 2004). Consecutive windows with the same anchor form a *passage*.
2. A passage whose anchor occurs only once in the corpus cannot contain a duplicate, so its text is
   not shuffled. The remaining passages are partitioned into shards by anchor.
3. Each shard indexes its passages, streams them through the index, and reports the intervals whose
   matching statistics reach the window length.

A hot anchor is salted across several shards. Windows that are first occurrences within such a shard
are regrouped in further passes until each has been compared with all identical windows. Hashes are
used only for partitioning; the index compares the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.llm.batches import (
    concat_ranges,
    map_rows,
    sizes_to_offsets,
    slice_batches,
    select_with_text,
    get_texts,
)
from placeloom.llm.fm_index import FMIndex
from placeloom.llm.tables import deduplicate_by_id
from placeloom.llm.words import Words, is_space, window_hashes, split_words
from placeloom.operators.joins import (
    materialize_and_join,
    salted_join,
    get_shuffle_partitions,
)
from placeloom.sources.workspace import (
    materialise,
    materialise_with_metrics,
    shuffle_cleanup,
    temporarily,
)

SHARD_WORDS = 200_000
FAN_IN = 512

# Long enough to be rare in ordinary prose, and short enough for many windows to share it.
_ANCHOR_WORDS = 8

# Approximate windows per passage in low-complexity text, where the same anchor keeps repeating.
_LOW_COMPLEXITY_WINDOWS = 32

_PASSAGES_SCHEMA = "anchor bigint, doc_id bigint, start int, n_words int"
_SHARD_RESULT_SCHEMA = "doc_id bigint, start int, end int, text string, n_slices bigint"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    carry: Sequence[str] = (),
    shard_words: int = SHARD_WORDS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_words`, `n_removed` and `spans`.

    A word is removed if it is part of `window` consecutive words that also start earlier, either in
    a document with a smaller id or in the same document. Spans are word offsets (end exclusive).
    Whitespace following a removed word is also removed; everything else is preserved.

    Null texts and texts shorter than the window are unchanged. Rows that share an id are
    deduplicated, keeping the smallest text. Rows with a null id cannot be ordered, so they are
    returned unchanged and cause no removals from other documents.
    """
    columns = list(dict.fromkeys(["doc_id", "text", *carry]))
    docs = deduplicate_by_id(select_with_text(docs, columns).select(columns))
    spans_by_doc = find_repeated_spans(docs, window, shard_words, fan_in).groupBy(
        "doc_id"
    )
    with shuffle_cleanup(docs.sparkSession):
        spans = spans_by_doc.agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS _spans")
        )
        docs_with_spans = materialize_and_join(docs, spans, "doc_id", "left")
    added_schema = "text string, n_words bigint, n_removed bigint, spans array<struct<start:int,end:int>>"
    return map_rows(docs_with_spans, _remove_spans, added_schema, ["doc_id", *carry])


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    shard_words: int = SHARD_WORDS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `(doc_id, start, end)` for each maximal span of repeated words. Ids must be unique.

    Each shard holds about `shard_words` words and at most about `fan_in` passages per anchor.
    Neither setting affects the result.
    """
    if window < 1 or fan_in < 2:
        raise ValueError("the window must be at least 1 and the fan-in at least 2")
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )
    repeats = []
    with shuffle_cleanup(docs.sparkSession):
        passages, n_words = _find_shared_passages(docs, window, fan_in)
        while n_words or not repeats:
            shard_results, metrics = materialise_with_metrics(
                _searched(passages, math.ceil(max(n_words, 1) / shard_words), window),
                n_unsettled="count(text)",
            )
            repeats.append(
                shard_results.where("text IS NULL").select("doc_id", "start", "end")
            )
            passages = shard_results.where("text IS NOT NULL").withColumns(
                {
                    "anchor": F.xxhash64("text"),
                    "n_slices": F.expr(f"ceil(n_slices / {fan_in})"),
                }
            )
            n_words = metrics["n_unsettled"] * window
    return _merge_intervals(reduce(DataFrame.union, repeats))


def _find_shared_passages(
    docs: DataFrame, window: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Return the passages with a non-unique anchor, including `text`, and their total word count."""
    with temporarily(
        docs.mapInArrow(partial(_extract_passages, window=window), _PASSAGES_SCHEMA)
    ) as passages:
        shared_anchors = materialise(
            passages.groupBy("anchor").count().where("count > 1")
        )
        shared_passages, metrics = materialise_with_metrics(
            salted_join(passages, shared_anchors, "anchor", counted="count").withColumn(
                "n_slices", F.expr(f"ceil(count / {fan_in})")
            ),
            n_words="coalesce(sum(n_words), 0L)",
        )
    passages_by_doc = shared_passages.groupBy("doc_id").agg(
        F.expr("collect_list(struct(anchor, n_slices, start, n_words)) AS passages")
    )
    passage_text_expr = """inline(transform(passages, p -> struct(p.anchor, p.n_slices, p.start,
        array_join(slice(words, p.start + 1, p.n_words), ' ') AS text)))"""
    docs_with_words = docs.join(passages_by_doc.hint("merge"), "doc_id").withColumn(
        "words", split_words("text")
    )
    return docs_with_words.selectExpr("doc_id", passage_text_expr), metrics["n_words"]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(_ANCHOR_WORDS, (window + 1) // 2)
    for batch in slice_batches(batches):
        words = Words(get_texts(batch))
        starts = words.window_starts(window)
        ngram_hashes = window_hashes(words.hashes, anchor_words)
        # Pack the position into the low 32 bits so the minimum identifies the leftmost minimizer.
        minimizers = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        for _ in range(window - anchor_words):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        anchor_positions = (minimizers[starts] & 0xFFFF_FFFF).astype(np.int64)
        change_points = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        first_windows = _select_passage_starts(
            change_points,
            ngram_hashes[anchor_positions[change_points]],
            words.owners[starts[change_points]],
        )
        rows = words.owners[starts[first_windows]]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[first_windows]].view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts[first_windows] - words.offsets[rows]).astype(np.int32),
                "n_words": (
                    np.diff(first_windows, append=len(starts)) + window - 1
                ).astype(np.int32),
            }
        )


def _select_passage_starts(
    change_points: np.ndarray, anchors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Select the passage starts from the windows where the anchor position changes.

    In low-complexity text such as "ha ha ha", the position changes at every word, so starting a
    passage at each change would copy the text `window` times. The first passage of such a run is
    kept separate from the rest so that its anchor is counted more than once.
    """
    is_run_start = np.ones(len(change_points), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    run_offsets = change_points - np.maximum.accumulate(
        np.where(is_run_start, change_points, 0)
    )
    return change_points[
        is_run_start
        | (np.diff(np.ceil(run_offsets / _LOW_COMPLEXITY_WINDOWS), prepend=0) != 0)
    ]


def _searched(passages: DataFrame, n_shards: int, window: int) -> DataFrame:
    shard_expr = f"pmod(xxhash64(anchor, pmod(xxhash64(doc_id, start), n_slices)), {n_shards}) AS shard"
    return (
        passages.selectExpr(shard_expr, "doc_id", "start", "text", "n_slices")
        .repartition(
            min(n_shards, get_shuffle_partitions(passages.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(lambda rows: _search_shard(rows, window), _SHARD_RESULT_SCHEMA)
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Return a shard's repeated intervals (null `text`) and unresolved windows (with `text`)."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = passages["text"].combine_chunks().cast(pa.string())
    representatives, representative_index = _select_representatives(texts)
    words = Words(texts.take(representatives))
    match_lengths = FMIndex(words.ids, words.offsets).matching_statistics(
        words.ids, words.offsets
    )

    def expand_to_rows(
        rows: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every position that falls within its representative passage."""
        bounds = np.searchsorted(positions, words.offsets)
        sizes = np.diff(bounds)[representative_index[rows]]
        return (
            np.repeat(rows, sizes),
            positions[concat_ranges(bounds[representative_index[rows]], sizes)],
        )

    def build_results(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        shift = (
            passages["start"].to_numpy()[rows]
            - words.offsets[representative_index[rows]]
        )
        return pa.table(
            {
                "doc_id": passages["doc_id"].take(rows),
                "start": (start + shift).astype(np.int32),
                "end": (end + shift).astype(np.int32),
                "text": texts.cast(passages["text"].type),
                "n_slices": passages["n_slices"].take(rows),
            }
        )

    # Keep only maximal matches: a match one word shorter than the previous one is contained in it.
    maximal_starts = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    rows, span_starts = expand_to_rows(np.arange(len(texts)), maximal_starts)
    repeats = build_results(
        rows, span_starts, span_starts + match_lengths[span_starts], pa.nulls(len(rows))
    )

    window_starts = words.window_starts(window)
    salted_rows = np.flatnonzero(passages["n_slices"].to_numpy() > 1)
    rows, span_starts = expand_to_rows(
        salted_rows, window_starts[match_lengths[window_starts] < window]
    )
    window_texts = words.phrases(span_starts, np.full(len(span_starts), window))
    return pa.concat_tables(
        [repeats, build_results(rows, span_starts, span_starts + window, window_texts)]
    )


def _select_representatives(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the representative rows to search, and each row's index into those representatives.

    All copies of a passage after the first have the same matching statistics, so the second copy
    represents them.
    """
    text_ids = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(text_ids, kind="stable")
    bounds = sizes_to_offsets(np.bincount(text_ids))
    second_copies = order[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
    return np.unique(
        np.minimum(np.arange(len(text_ids)), second_copies[text_ids]),
        return_inverse=True,
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    spans = batch["_spans"].fill_null([])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    bounds = np.column_stack([field.to_numpy() for field in spans.flatten().flatten()])
    offsets = spans.offsets.to_numpy() - spans.offsets[0].as_py()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(offsets)):
        text, doc_spans = texts[row], bounds[offsets[row] : offsets[row + 1]]
        space_mask = is_space(np.frombuffer(b" " + text, np.uint8))
        word_starts = np.append(
            np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
        )
        cut_points = [0, *word_starts[doc_spans.ravel()], len(text)]
        texts[row] = b"".join(
            text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
        )
        n_removed[row] = np.diff(doc_spans).sum()
    return [
        pa.array(texts, pa.string()),
        Words(get_texts(batch)).counts,
        n_removed,
        spans,
    ]
