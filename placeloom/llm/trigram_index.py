"""An inverted index from trigrams to documents, stored as a table of segments.

Each row is one segment: about a megabyte of `documents`, plus `postings` that map each trigram to
the positions of the documents containing it. Postings are co-located with their texts, so neither
building the index nor fetching a query's candidates needs a shuffle, and no trigram is a hot key.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from placeloom.llm.batches import (
    to_byte_buffers,
    slice_batches,
    select_with_text,
    get_texts,
)
from placeloom.llm.trigram_queries import MATCH_ALL, AllOf, Query


def build_index(
    docs: DataFrame, trigrams: Collection[int] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a trigram index over every row, treating null text as empty.

    A full index can be written once and reused for any pattern. An index restricted to `trigrams`
    is faster to build, but only supports queries that use no other trigrams.
    """
    text_df = select_with_text(docs, ["doc_id", *carry])
    selected_trigrams = None if trigrams is None else sorted(trigrams)
    schema = (
        StructType()
        .add("documents", ArrayType(text_df.schema.toNullable()))
        .add("postings", DataType.fromDDL("map<int, array<int>>"))
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(2**24, selected_trigrams is None)
        trigram_mask[selected_trigrams or []] = True
        for batch in slice_batches(batches):
            documents = pa.ListArray.from_arrays(
                [0, batch.num_rows], batch.to_struct_array()
            )
            yield pa.record_batch(
                [documents, _postings(get_texts(batch), trigram_mask)], schema.names
            )

    return text_df.mapInArrow(build_segments, schema)


def candidate_positions(query: Query) -> Column:
    """Return the positions of the documents in a segment that satisfy `query`."""
    return F.expr(_merge_postings_sql(query))


def _merge_postings_sql(query: Query) -> str:
    if query == MATCH_ALL:
        return "sequence(0, size(documents) - 1)"
    if isinstance(query, int):
        return f"coalesce(try_element_at(postings, {query}), array())"
    first, *rest = map(_merge_postings_sql, query.parts)
    merge_func = "array_intersect" if isinstance(query, AllOf) else "array_union"
    return f"aggregate(array({', '.join(rest)}), {first}, (held, next) -> {merge_func}(held, next))"


def _postings(texts: pa.StringArray, trigram_mask: np.ndarray) -> pa.MapArray:
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    data_int32 = data.astype(np.int32)
    codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
    positions = np.flatnonzero(trigram_mask[codes])
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    is_within_doc = positions + 3 <= offsets[doc_indices + 1]
    pairs = np.sort(
        np.unique(
            (codes[positions].astype(np.int64) << 32 | doc_indices)[is_within_doc]
        )
    )
    trigrams, starts = np.unique(pairs >> 32, return_index=True)
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(pairs)), pairs.astype(np.int32)
    )
    return pa.MapArray.from_arrays(
        [0, len(trigrams)], trigrams.astype(np.int32), posting_lists
    )
