"""Encode and decode text columns. Token ids are packed into `binary` as little-endian uint32."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placeloom.llm.batches import (
    SLICE_BYTES,
    from_byte_buffers,
    to_byte_buffers,
    map_rows,
    map_texts,
)
from placeloom.llm.bpe_stream import (
    BOUNDARY_ID,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from placeloom.llm.pretokens import END_OF_TEXT

ID_TYPE = np.dtype("<u4")


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `(doc_id, n_tokens, ids)` for every row, including duplicate and null `doc_id`s.

    Token ids match the tokenizers library with `add_special_tokens=False`: no special tokens are
    added, but any that appear in the text are encoded. Null or empty text produces no tokens.
    """
    added_schema = "n_tokens bigint, ids binary"
    return map_texts(
        docs, lambda texts: _encode(texts, vocabulary), added_schema, ["doc_id", *carry]
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode `ids` into `(doc_id, text)` rows, keeping special tokens. Null `ids` decode to ''."""
    return map_rows(
        df.select("doc_id", "ids", *carry),
        lambda batch: [_decode(batch["ids"].fill_null(b""), vocabulary)],
        "text string",
        ["doc_id", *carry],
        bulky="ids",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning the `encode_texts` columns plus `decoded`."""

    def encode_and_decode(texts: pa.StringArray) -> list:
        n_tokens, ids = _encode(texts, vocabulary)
        return [n_tokens, ids, _decode(ids, vocabulary)]

    added_schema = "n_tokens bigint, ids binary, decoded string"
    return map_texts(docs, encode_and_decode, added_schema, ["doc_id"])


def encode_id_stream(texts: pa.StringArray, vocabulary: Vocabulary) -> np.ndarray:
    """Encode all texts into one flat array of token ids, with `BOUNDARY_ID` after each text."""
    data, _ = to_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", END_OF_TEXT)
    )
    encoder = StreamEncoder(vocabulary)
    chunks = np.array_split(data, max(len(data) // SLICE_BYTES, 1))
    return np.concatenate([encoder.feed(chunk.tobytes()) for chunk in chunks])


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `ids` at `offsets` and pack each slice into one binary value."""
    return from_byte_buffers(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)


def _encode(texts: pa.StringArray, vocabulary: Vocabulary) -> list:
    ids = encode_id_stream(texts, vocabulary)
    offsets = np.append(0, np.flatnonzero(ids == BOUNDARY_ID) - np.arange(len(texts)))
    return [np.diff(offsets), pack_ids(ids[ids != BOUNDARY_ID], offsets)]


def _decode(packed_ids: pa.BinaryArray, vocabulary: Vocabulary) -> pa.StringArray:
    decoder, texts = StreamDecoder(vocabulary), []
    chunk_size = SLICE_BYTES // ID_TYPE.itemsize
    for value in packed_ids:
        ids = np.frombuffer(value.as_buffer(), ID_TYPE)
        parts = [
            decoder.feed(ids[start : start + chunk_size])
            for start in range(0, len(ids), chunk_size)
        ]
        texts.append("".join([*parts, decoder.finish()]))
    return pa.array(texts, pa.string())
