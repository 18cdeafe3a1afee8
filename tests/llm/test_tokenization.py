"""Test the streaming BPE encoder and decoder against the `tokenizers` library."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import queries
from placeloom.llm.bpe_merges import MergeList
from placeloom.llm.bpe_stream import (
    BOUNDARY_ID,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from placeloom.llm.pretokens import END_OF_TEXT
from placeloom.llm.tokenization import decode_ids, encode_texts
from tests.llm.corpora import make_documents_df, reference_token_ids, library_tokenizer
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t  \u0085\x1c'.!1²aé漢\U0001f600",
    *"s re ll <| <|endoftext|>".split(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def encode_in_chunks(encoder: StreamEncoder, text: str, chunk_size: int) -> list[int]:
    data = text.encode() + END_OF_TEXT
    return [
        i
        for offset in range(0, len(data), chunk_size)
        for i in encoder.feed(data[offset : offset + chunk_size])
    ]


def test_encoding_and_decoding_match_reference_tokenizer(spark, corpus):
    expected = []
    for doc_id, text in corpus.texts.items():
        token_ids = reference_token_ids(text)
        decoded = (
            library_tokenizer().decode(token_ids, skip_special_tokens=False).encode()
        )
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(token_ids, "<u4").tobytes(), decoded)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus.folder), expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=80), st.integers(1, 40)
)
def test_encoding_is_independent_of_chunk_boundaries(vocabulary, fragments, chunk_size):
    text = "".join(fragments)
    assert encode_in_chunks(StreamEncoder(vocabulary), text, chunk_size) == [
        *reference_token_ids(text),
        BOUNDARY_ID,
    ]


def test_encodes_random_unicode_code_points(vocabulary):
    code_points = Random(1).sample([*range(0xD800), *range(0xE000, 0x34000)], 20_000)
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_in_chunks(StreamEncoder(vocabulary), text, 9999) == [
        *reference_token_ids(text),
        BOUNDARY_ID,
    ]


@pytest.mark.parametrize("alphabet", ["etaoinshr", "-=", "0", " \n", "ÃÂ"])
def test_encodes_long_pretoken_in_constant_memory(vocabulary, alphabet):
    text = "".join(Random(1).choices(alphabet, k=30_000))
    encoder, token_ids = StreamEncoder(vocabulary), []
    for offset in range(0, len(text), 700):
        token_ids += encoder.feed(text[offset : offset + 700].encode()).tolist()
        assert encoder.n_held_bytes < 4 * vocabulary.merges.lookahead + 64 < 3000
    assert token_ids + encoder.feed(END_OF_TEXT).tolist() == [
        *reference_token_ids(text),
        BOUNDARY_ID,
    ]


def test_merge_chain_requires_full_lookahead():
    merges = MergeList(range(256), [(n - 1, n, 256 + n) for n in range(10, 0, -1)])
    assert merges.lookahead == 10
    assert merges.apply(bytes(range(10)))[0] != merges.apply(bytes(range(11)))[0]


@pytest.mark.parametrize("seed", range(20))
def test_stable_tokens_are_unaffected_by_later_input(seed):
    rng = Random(seed)
    token_bytes = {0: b"\0", 1: b"\1"}
    rules = []
    while len(rules) < 6:
        left, right = rng.choices(list(token_bytes), k=2)
        if token_bytes[left] + token_bytes[right] not in token_bytes.values():
            token_bytes[256 + len(rules)] = token_bytes[left] + token_bytes[right]
            rules.append((left, right, 256 + len(rules)))
    merges = MergeList(range(256), rules)
    for _ in range(5):
        data = bytes(rng.choices([0, 1], k=4 * (merges.lookahead + 1)))
        stable_ids, pending_bytes = merges.settle(data)
        assert len(pending_bytes) <= merges.lookahead
        for suffix in map(bytes, product([0, 1], repeat=5)):
            assert stable_ids + merges.apply(pending_bytes + suffix) == merges.apply(
                data + suffix
            )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.one_of(st.integers(90, 255), st.integers(50_250, 50_260)), max_size=12)
)
def test_decoder_handles_invalid_utf8_and_unknown_ids(vocabulary, token_ids):
    decoder = StreamDecoder(vocabulary)
    text = "".join(decoder.feed(np.array([i])) for i in token_ids) + decoder.finish()
    assert text == library_tokenizer().decode(token_ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, "Hé!"), (1, "Hé!"), (None, " "), (2, None)], "ids", "n_tokens"
    )
    decoded_df = decode_ids(
        encode_texts(docs_df, vocabulary, carry=["ids"]), vocabulary
    )
    assert_same_rows(decoded_df, [(1, "Hé!"), (1, "Hé!"), (None, " "), (2, "")])
