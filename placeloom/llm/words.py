"""Split text into words on ASCII whitespace, and hash words and n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.llm.batches import concat_ranges, sizes_to_offsets

# The odd multiplier of Fibonacci hashing, 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_words(column: str) -> Column:
    """Split a text column into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(column, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, as a flat `strings` array with per-text `offsets`."""

    def __init__(self, texts: pa.StringArray):
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.strings = word_lists.flatten().filter(is_non_empty)
        self.offsets = sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """The zero-based dictionary index of each word, comparable only within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        distinct_words = self._encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
        """Return the `sizes[i]` words from each index `starts[i]`, joined by single spaces."""
        phrase_words = self.strings.take(concat_ranges(starts, sizes))
        return pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), phrase_words), " "
        )


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of `size` consecutive values."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.ones(max(len(values) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes
