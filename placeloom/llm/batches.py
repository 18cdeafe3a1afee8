"""Helpers for running vectorized functions over DataFrame text in Arrow slices of about 1 MiB."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of this size or of its longest text, if larger.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about `SLICE_BYTES` of `column` each. Values are never split."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))
            yield batch.slice(start, stop - start)
            start = stop
    # Spark reuses Python workers, so an idle worker would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def select_with_text(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and `text`, replacing invalid UTF-8 in `text` with U+FFFD."""
    other_columns = [column for column in dict.fromkeys(columns) if column != "text"]
    return docs.select(*other_columns, F.make_valid_utf8("text").alias("text"))


def build_output_schema(
    df: DataFrame, keep_columns: Sequence[str], added_ddl: str
) -> tuple[list[str], StructType]:
    """Return the `keep_columns` not replaced by `added_ddl` columns, and the combined schema."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_columns = [
        column
        for column in dict.fromkeys(keep_columns)
        if column.lower() not in added_schema.names
    ]
    return (
        passthrough_columns,
        StructType(
            [*df.select(passthrough_columns).schema, *added_schema]
        ).toNullable(),
    )


def map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    keep_columns: Sequence[str],
    bulky: str = "text",
) -> DataFrame:
    """Return `keep_columns` plus the `added_ddl` columns that `func` computes for each slice.

    Slices are sized by the byte length of the `bulky` column.
    """
    passthrough_columns, schema = build_output_schema(df, keep_columns, added_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, bulky):
            yield pa.record_batch(
                [*batch.select(passthrough_columns).columns, *func(batch)], schema.names
            )

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Like `map_rows`, but pass `func` only the `text` column, with nulls as empty strings."""
    return map_rows(
        select_with_text(docs, keep_columns),
        lambda batch: func(get_texts(batch)),
        added_ddl,
        keep_columns,
    )


def get_texts(batch: pa.RecordBatch) -> pa.StringArray:
    return batch["text"].fill_null("").cast(pa.string())


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, giving 0 for empty ones. `offsets` must span all values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
