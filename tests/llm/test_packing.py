"""Test sequence packing for exact token coverage, low padding and load-balanced steps."""

from collections import Counter
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.bpe_stream import Vocabulary
from placeloom.llm.packing import (
    CAPACITY_TIERS,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tests.llm.corpora import make_documents_df, reference_token_ids
from tests.support import make_df, group_by, to_records

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def assert_contiguous(chunks: list, position_field: str) -> int:
    """Assert that chunks are contiguous starting at 0, and return their total length."""
    chunks = sorted(chunks, key=lambda chunk: getattr(chunk, position_field))
    *starts, total = accumulate((chunk.length for chunk in chunks), initial=0)
    assert [getattr(chunk, position_field) for chunk in chunks] == starts
    return total


def check_padding_ratio(chunks: list) -> float:
    """Validate each sequence and return padding as a fraction of total capacity."""
    sequences = group_by(chunks, lambda chunk: chunk.sequence_id)
    total_capacity = 0
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        n_tokens, (capacity,) = assert_contiguous(sequence_chunks, "offset"), {
            chunk.capacity for chunk in sequence_chunks
        }
        assert n_tokens == capacity or n_tokens < capacity == CAPACITY_TIERS[-1]
        total_capacity += capacity
    return (
        1 - sum(chunk.length for chunk in chunks) / total_capacity
        if total_capacity
        else 0.0
    )


def assert_valid_packing(chunks: list, texts: dict[int, str]) -> None:
    chunks_by_doc = group_by(chunks, lambda chunk: chunk.doc_id)
    assert chunks_by_doc.keys() == texts.keys()
    for doc_id, doc_chunks in chunks_by_doc.items():
        token_ids = np.array([*reference_token_ids(texts[doc_id]), 1], "<u4")
        assert assert_contiguous(doc_chunks, "start") == len(token_ids)
        for chunk in doc_chunks:
            assert chunk.doc_tokens == len(token_ids)
            assert chunk.ids_crc32 == crc32(
                token_ids[chunk.start : chunk.start + chunk.length]
            )
    check_padding_ratio(chunks)


def test_packs_each_token_once_with_low_padding(spark, corpus):
    chunks = to_records(queries.tiered_packing(spark, corpus.folder))
    assert_valid_packing(chunks, corpus.texts)
    assert check_padding_ratio(chunks) < 0.01


def test_fills_tiers_with_shorter_chunks_and_balances_steps(spark, without_broadcasts):
    rng = Random(1)
    lengths = [min(int(rng.lognormvariate(5.6, 0.9)) + 1, 2048) for _ in range(9000)]
    chunks_df = make_df(
        spark, PIECES_SCHEMA, [(i, 0, length) for i, length in enumerate(lengths)]
    )
    chunks = to_records(pack_chunks(chunks_df, n_devices=4, shard_pieces=2000))
    assert len(chunks) == len(lengths) and check_padding_ratio(chunks) < 0.01
    assert {chunk.capacity for chunk in chunks} == set(CAPACITY_TIERS)
    assert any(chunk.capacity == 2048 and chunk.length <= 512 for chunk in chunks)

    steps = group_by(chunks, lambda chunk: chunk.step)
    partial_step_tiers = []
    busy_time = 0
    idle_time = 0
    for step_chunks in steps.values():
        (capacity,) = {chunk.capacity for chunk in step_chunks}
        sequences_per_device = Counter(
            device for device, _ in {(c.device, c.sequence_id) for c in step_chunks}
        )
        if sequences_per_device != dict.fromkeys(range(4), 2048 // capacity):
            partial_step_tiers.append(capacity)
        costs = [
            sum(c.length**2 for c in step_chunks if c.device == device)
            for device in sequences_per_device
        ]
        busy_time = busy_time + sum(costs)
        idle_time = idle_time + max(costs) * len(costs) - sum(costs)
    assert (
        len(partial_step_tiers) == len(set(partial_step_tiers))
        and idle_time < 0.01 * busy_time
    )


def test_assembly_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (1, "a b c d e f g h i"),
        (None, "x"),
        (None, "y"),
        (2, None),
    ]
    docs_df = make_documents_df(spark, rows, "length", "ids", "offset")
    chunks_df = chunk_documents(docs_df, Vocabulary.load(), end_id=1, longest=8)
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "7 AS offset", "7 AS _window", "7 AS position"),
        [4, 8],
    )
    sequences = to_records(assemble_sequences(packed_df, pad_id=60_000))
    token_counts = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sum(sequence.lengths)
        assert token_ids[n_tokens:] == [60_000] * (sequence.capacity - n_tokens)
        token_counts.update(token_ids[:n_tokens])
    assert token_counts == Counter(
        i for _, text in rows[1:] for i in [*reference_token_ids(text), 1]
    )


def test_rejects_chunk_longer_than_largest_tier(spark):
    with pytest.raises(ValueError, match="length"):
        pack_chunks(make_df(spark, PIECES_SCHEMA, [(1, 0, 2049)]))
