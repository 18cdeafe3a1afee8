"""Pack documents into training sequences of several lengths (based on Yao et al., 2025).

Each chunk belongs to the smallest capacity tier that fits it. Tiers are packed from largest to
smallest: a chunk opens a window in its tier, and shorter chunks fill the remaining space. Windows
in the smaller tiers are kept only if exactly full, so only the largest windows need padding.
Finally, windows with the same tier and similar attention cost are grouped into training steps to
balance the load across devices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import (
    concat_ranges,
    sizes_to_offsets,
    build_output_schema,
    slice_batches,
    select_with_text,
    get_texts,
)
from placeloom.llm.bpe_stream import BOUNDARY_ID, Vocabulary
from placeloom.llm.tables import deduplicate_by_id
from placeloom.llm.tokenization import ID_TYPE, encode_id_stream, pack_ids
from placeloom.operators.joins import get_shuffle_partitions
from placeloom.operators.ordering import with_global_position
from placeloom.sources.workspace import materialise, materialise_with_metrics

CAPACITY_TIERS = (512, 1024, 2048)
CHUNKS_PER_SHARD = 16_384

_LAYOUT_COLUMNS = ["sequence_id", "offset", "capacity", "step", "device"]


def chunk_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    longest: int = CAPACITY_TIERS[-1],
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into chunks.

    Returns `(doc_id, start, length, doc_tokens, ids)`. Only documents longer than `longest` tokens
    are split, at multiples of that length. A null or empty text yields just `end_id`. Rows are
    deduplicated by id, keeping the smallest text; each row with a null id is a separate document.
    """
    deduplicated_df = deduplicate_by_id(select_with_text(docs_df, ["doc_id"]))
    added_fields = "start bigint, length bigint, doc_tokens bigint, ids binary"
    _, schema = build_output_schema(deduplicated_df, ["doc_id"], added_fields)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids = encode_id_stream(get_texts(batch), vocabulary)
            doc_ends = np.flatnonzero(token_ids == BOUNDARY_ID)
            token_ids[doc_ends] = end_id
            doc_lengths = np.diff(doc_ends, prepend=-1)
            n_chunks = -(-doc_lengths // longest)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            starts = concat_ranges(np.zeros_like(doc_lengths), n_chunks) * longest
            lengths = np.minimum(doc_lengths[doc_indices] - starts, longest)
            chunks = pack_ids(token_ids, sizes_to_offsets(lengths))
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                chunks,
            ]
            yield pa.record_batch(columns, schema.names)

    return deduplicated_df.mapInArrow(chunk_partition, schema)


def pack_chunks(
    chunks_df: DataFrame,
    tiers: Sequence[int] = CAPACITY_TIERS,
    n_devices: int = 8,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk from `chunk_documents` to a training sequence.

    Only `doc_id`, `start` and `length` are required; other columns pass through. Adds or overwrites
    `sequence_id` (contiguous from 0), the chunk's `offset` in the sequence, and the sequence's
    `capacity`, `step` and `device`. All sequences in a step have the same capacity, and each device
    gets as many as fit in the largest tier. Only the last step of a tier may be incomplete. Chunks
    of equal length are taken in id order.

    Chunks are hash-partitioned into shards of about `shard_pieces` rows, regardless of their
    source, and each shard is packed independently.
    """
    tiers = sorted(set(tiers))
    chunks_df, metrics = materialise_with_metrics(
        chunks_df.drop(*_LAYOUT_COLUMNS, "_window").withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        n_pieces="count(*)",
        n_misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {tiers[-1]})",
    )
    if metrics["n_misfits"]:
        raise ValueError(f"every piece must have a length from 1 to {tiers[-1]}")
    n_shards = max(math.ceil(metrics["n_pieces"] / shard_pieces), 1)
    shard_expr = (
        f"pmod(xxhash64(doc_id, start, IF(doc_id IS NULL, _row, 0)), {n_shards})"
    )
    sharded_df = chunks_df.withColumn("_shard", F.expr(shard_expr)).drop("_row")
    _, schema = build_output_schema(
        sharded_df, sharded_df.columns, "_window bigint, offset bigint, capacity int"
    )
    packed_df = materialise(
        sharded_df.repartition(
            min(n_shards, get_shuffle_partitions(chunks_df.sparkSession)), "_shard"
        )
        .groupBy("_shard")
        .applyInArrow(lambda chunks: _pack_shard(chunks, tiers), schema)
    )
    steps_df = _assign_balanced_steps(packed_df, tiers, n_devices)
    input_columns = sharded_df.drop("_shard").columns
    return packed_df.join(steps_df, ["_shard", "_window"]).select(
        *input_columns, *_LAYOUT_COLUMNS
    )


def assemble_sequences(packed_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per packed sequence, with its padded `ids` and the `lengths` of its chunks."""
    padding_hex = pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()
    concat_expr = "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part))"
    sequence_columns = ["sequence_id", "capacity", "step", "device"]
    return (
        packed_df.groupBy(sequence_columns)
        .agg(F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"))
        .selectExpr(
            *sequence_columns,
            "pieces.length AS lengths",
            f"rpad({concat_expr}, capacity * {ID_TYPE.itemsize}, X'{padding_hex}') AS ids",
        )
    )


class _ChunkPool:
    """Unassigned chunks, bucketed by length."""

    def __init__(self, lengths: list[int], chunk_indices: Sequence[int], longest: int):
        self._waiting = [[] for _ in range(longest + 1)]
        for chunk_index in reversed(chunk_indices):
            self._waiting[lengths[chunk_index]].append(chunk_index)
        self._has = bytearray(map(bool, self._waiting))

    def longest_up_to(self, max_length: int) -> int:
        return max(self._has.rfind(1, 0, max_length + 1), 0)

    def take_window(self, free_space: int) -> list[int]:
        """Pop the longest chunk that fits, then the chunks that best fill the remaining space."""
        window = []
        length = self.longest_up_to(free_space)
        while length:
            window.append(self._waiting[length].pop())
            self._has[length] = bool(self._waiting[length])
            free_space -= length
            length = self._best_filler(free_space)
        return window

    def _best_filler(self, free_space: int) -> int:
        """Return a length that fills `free_space` alone or in a pair, else the closest fit."""
        if self._has[free_space]:
            return free_space
        is_available = np.frombuffer(self._has, bool, free_space + 1)
        pair_mask = (is_available & is_available[::-1]).tobytes()
        # Prefer the most balanced pair to save very short chunks, since only they fit small gaps.
        length = pair_mask.find(1, free_space // 2 + 1)
        return length if length > 0 else self.longest_up_to(free_space)


def _fill_windows(
    lengths: list[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the capacity and chunk indices of each packed window."""
    max_capacity, leftovers = tiers[-1], []
    pool = _ChunkPool(lengths, range(len(lengths)), max_capacity)
    for lower_capacity, capacity in reversed(list(zip([0, *tiers], tiers))):
        while pool.longest_up_to(capacity) > lower_capacity:
            window = pool.take_window(capacity)
            if capacity == max_capacity or sum(lengths[i] for i in window) == capacity:
                yield capacity, window
            else:
                leftovers += window
    pool = _ChunkPool(lengths, leftovers, max_capacity)
    while window := pool.take_window(max_capacity):
        yield max_capacity, window


def _pack_shard(chunks: pa.Table, tiers: Sequence[int]) -> pa.Table:
    chunks = chunks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths = chunks["length"].to_numpy().tolist()
    window_ids, offsets, capacities = np.zeros((3, len(lengths)), np.int64)
    for window_id, (capacity, window) in enumerate(_fill_windows(lengths, tiers)):
        offset = 0
        for i in window:
            window_ids[i], offsets[i], capacities[i] = window_id, offset, capacity
            offset += lengths[i]
    added_columns = {
        "_window": window_ids,
        "offset": offsets,
        "capacity": capacities.astype(np.int32),
    }
    return pa.table({**dict(zip(chunks.column_names, chunks.columns)), **added_columns})


def _assign_balanced_steps(
    packed_df: DataFrame, tiers: Sequence[int], n_devices: int
) -> DataFrame:
    """Sort each tier's windows by attention cost and assign them to devices in snake order."""
    costs_df = packed_df.groupBy("_shard", "_window", "capacity").agg(
        F.expr("sum(length * length) AS cost")
    )
    windows_df, _ = with_global_position(
        costs_df, ["capacity", "cost", "_shard", "_window"]
    )
    window_counts = dict(windows_df.groupBy("capacity").count().collect())
    step = F.lit(None)
    slot = F.lit(None)
    first_window = 0
    first_step = 0
    for capacity in tiers:
        windows_per_step = n_devices * (tiers[-1] // capacity)
        in_tier = F.col("capacity") == capacity
        index_expr = f"(position - {first_window})"
        step = F.when(
            in_tier, F.expr(f"{first_step} + {index_expr} DIV {windows_per_step}")
        ).otherwise(step)
        slot = F.when(
            in_tier, F.expr(f"{index_expr} % {windows_per_step} % {2 * n_devices}")
        ).otherwise(slot)
        first_window += window_counts.get(capacity, 0)
        first_step += math.ceil(window_counts.get(capacity, 0) / windows_per_step)
    return windows_df.select(
        "_shard",
        "_window",
        F.col("position").alias("sequence_id"),
        step.alias("step"),
        F.least(slot, 2 * n_devices - 1 - slot).cast("int").alias("device"),
    )
