r"""Byte-level BPE pre-tokenization: find the pre-token boundaries that merges cannot cross.

The split is usually defined by the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

This module implements it as a local rule over the few characters around each position, so a stream
can be split without buffering a whole pre-token.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Regex, pre_tokenizers

# Maximum lookbehind and lookahead needed to determine a boundary.
CONTEXT_BYTES = 16

# Sentinel bytes that never occur in UTF-8. Each is its own pre-token and ends the preceding text.
END_OF_TEXT, SPECIAL_TOKEN = b"\xff", b"\xfe"

_OTHER, _LETTER, _NUMBER, _SPACE, _MARK, _UNKNOWN = range(6)
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Finds pre-token boundaries, caching the character class of each code point it sees."""

    def __init__(self):
        self._by_code = np.full(0x200000, _UNKNOWN, np.uint8)
        class_by_byte = np.full(256, _OTHER, np.uint8)
        class_by_byte[:0x80] = self._classes(np.arange(0x80))
        class_by_byte[0xC2:0xF5] = _UNKNOWN
        class_by_byte[list(END_OF_TEXT + SPECIAL_TOKEN)] = _MARK
        self._by_byte = class_by_byte.tobytes()

    def piece_starts(self, text: bytes) -> np.ndarray:
        """Return a per-byte mask of pre-token starts; unreliable near an end with no sentinel."""
        padded = text + bytes(4)
        data = np.frombuffer(padded, np.uint8)
        byte_classes = np.frombuffer(
            bytearray(padded).translate(self._by_byte), np.uint8
        )
        self._classify_wide_characters(data, byte_classes)
        is_start = np.append(
            True, (byte_classes[1:] != byte_classes[:-1]) | (byte_classes[1:] == _MARK)
        )

        # Split off the last character of a whitespace run; a space joins the next pre-token.
        last_whitespace = np.flatnonzero(
            (byte_classes[:-1] == _SPACE) & (byte_classes[1:] < _SPACE)
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != 0x20
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_start[last_whitespace] = True

        for match in _CONTRACTION_PATTERN.finditer(text):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True
        return is_start[: len(text)]

    def _classify_wide_characters(
        self, data: np.ndarray, byte_classes: np.ndarray
    ) -> None:
        lead_offsets = np.flatnonzero(byte_classes == _UNKNOWN)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        code_points = data[lead_offsets] & 0x7F >> widths
        for i in range(1, 4):
            code_points = np.where(
                widths > i,
                code_points << 6 | data[lead_offsets + i] & 0x3F,
                code_points,
            )
        char_classes = self._classes(code_points)
        for i in range(4):
            byte_classes[lead_offsets[widths > i] + i] = char_classes[widths > i]

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using `tokenizers`, whose Unicode version differs from Python's."""
        uncached = np.unique(code_points[self._by_code[code_points] == _UNKNOWN])
        if len(uncached):
            self._by_code[uncached] = _OTHER
            for char_class, pattern in (
                (_LETTER, r"\p{L}"),
                (_NUMBER, r"\p{N}"),
                (_SPACE, r"\s"),
            ):
                splitter = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed")
                runs = splitter.pre_tokenize_str("".join(map(chr, uncached)))
                self._by_code[
                    [ord(character) for run, _ in runs for character in run]
                ] = char_class
        return self._by_code[code_points]
