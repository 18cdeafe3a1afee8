"""Streaming byte-level BPE encoder and decoder with bounded memory use."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from placeloom.llm.batches import from_byte_buffers, to_byte_buffers
from placeloom.llm.bpe_merges import MergeList
from placeloom.llm.pretokens import (
    CONTEXT_BYTES,
    END_OF_TEXT,
    SPECIAL_TOKEN,
    PreTokenizer,
)

# The id that the encoder emits for `END_OF_TEXT`.
BOUNDARY_ID = -1


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's merge list, the bytes of each token id, and its special token ids."""

    merges: MergeList
    spellings: pa.BinaryArray
    specials: dict[bytes, int]

    @classmethod
    def load(
        cls, file_name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Vocabulary:
        """Load a Hugging Face `tokenizers` file from `folder` (default: `$TOKENIZER_DIR`).

        Only the driver needs the file; its contents are shipped to the executors.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls.from_definition(json.loads(path.read_bytes()))

    @classmethod
    def from_definition(cls, definition: dict) -> Vocabulary:
        """Build a vocabulary from a tokenizer definition, ignoring truncation and padding.

        Raises `ValueError` unless the tokenizer is plain byte-level BPE.
        """
        _validate_tokenizer_definition(definition)
        token_to_id = definition["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        pairs = (
            p.split(" ") if isinstance(p, str) else p
            for p in definition["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        special_tokens = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {
            i: t.translate(char_to_byte).encode("latin-1", "replace")
            for t, i in token_to_id.items()
        }
        id_to_bytes |= {i: token for token, i in special_tokens.items()}
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        return cls(
            MergeList([token_to_id[c] for c in byte_to_char], merges),
            token_bytes,
            special_tokens,
        )


class StreamEncoder:
    """Encodes arbitrarily split UTF-8 chunks, emitting each id once no later input can change it.

    Feed `END_OF_TEXT` after each text to flush its remaining ids, followed by `BOUNDARY_ID`.
    Between calls, the encoder buffers a few bytes that are not yet pre-tokenized, plus up to about
    four times `lookahead` bytes of the current incomplete piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._specials = vocabulary.specials
        self._special = re.compile(b"|".join(map(re.escape, self._specials)) or b"(?!)")
        self._margin = CONTEXT_BYTES + max(map(len, self._specials), default=0)
        self._finder = PreTokenizer()
        self._context = END_OF_TEXT
        self._undivided = b""
        self._open = b""
        self._special_ids: deque[int] = deque()

    @property
    def n_held_bytes(self) -> int:
        return len(self._context) + len(self._undivided) + len(self._open)

    def feed(self, chunk: bytes) -> np.ndarray:
        data, offsets = self._divide(chunk)
        complete_ids = self._merges.apply_to_all(from_byte_buffers(data, offsets))
        stable_ids, self._open = self._merges.settle(data[offsets[-1] :])
        ids = np.concatenate([complete_ids, np.array(stable_ids, np.int32)])
        is_end, is_special = (
            ids == self._merges.byte_ids[b] for b in END_OF_TEXT + SPECIAL_TOKEN
        )
        ids[is_end] = BOUNDARY_ID
        ids[is_special] = [
            self._special_ids.popleft() for _ in range(np.count_nonzero(is_special))
        ]
        return ids

    def _divide(self, chunk: bytes) -> tuple[bytes, np.ndarray]:
        """Pre-tokenize as much of the buffered input and `chunk` as possible.

        Returns those bytes, prefixed by the pending incomplete piece, and the offsets of the
        complete pieces.
        """
        text = self._context + self._special.sub(self._mark, self._undivided + chunk)
        start = len(self._context)
        is_final = text.endswith(END_OF_TEXT)
        end = len(text) if is_final else max(len(text) - self._margin, start)
        self._context, self._undivided = (
            text[max(end - CONTEXT_BYTES, 0) : end],
            text[end:],
        )
        is_piece_start = self._finder.piece_starts(text)[start:end]
        is_boundary = np.concatenate(
            [np.zeros(len(self._open), bool), is_piece_start, [is_final]]
        )
        is_boundary[0] = True
        return self._open + text[start:end], np.flatnonzero(is_boundary)

    def _mark(self, match: re.Match) -> bytes:
        self._special_ids.append(self._specials[match[0]])
        return SPECIAL_TOKEN


class StreamDecoder:
    """Incrementally decodes token ids, buffering at most three bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return self._characters.decode(
            to_byte_buffers(self._spellings.take(valid_ids))[0].tobytes()
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._characters.decode(b"", final=True)


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in tokenizer files.

    Printable Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
    """
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
