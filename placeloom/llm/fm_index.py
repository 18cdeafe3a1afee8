"""An FM-index over the words of one shard (Ferragina and Manzini, 2000).

The text and its suffix array are discarded once the index is built. The index retains the
Burrows-Wheeler transform in a wavelet tree, plus the LCP interval tree that backward search needs
to compute matching statistics (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from placeloom.llm.wavelet_tree import WaveletTree

_SEPARATOR = 0


class FMIndex:
    """An index over passages of dense, zero-based word `ids`, delimited by `offsets`."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray):
        ids_by_frequency = np.argsort(-np.bincount(ids), kind="stable")
        self._symbol_of = np.argsort(ids_by_frequency) + 1
        text = np.insert(self._symbol_of[ids], offsets[1:], _SEPARATOR)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._n_rows = len(text)
        # `_depth[i]` is the longest common prefix (LCP) length, in words, of rows i - 1 and i.
        depth = np.concatenate([[-1], lcp, [-1]])
        self._depth = depth.astype(np.min_scalar_type(-2 - int(depth.max())))
        self._low, self._high = _find_nearest_smaller(self._depth)
        low, high = self._low[1:-1], self._high[1:-1]
        word_positions = (np.cumsum(text != _SEPARATOR, dtype=np.int32) - 1)[
            suffix_array
        ]
        self._earliest = np.zeros(len(text), np.int32)
        self._earliest[self._home(low, high)] = _range_minima(word_positions, low, high)

    def matching_statistics(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest phrase starting at each word that also starts earlier.

        Phrases never cross passage boundaries. The indexed passages are scanned in lockstep, each
        from its last word to its first. Each step prepends one word to the current match by
        backward search, then truncates the match from the right until it has an earlier occurrence.
        """
        match_lengths = np.zeros(len(ids), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        low = np.zeros(len(pos), np.int64)
        high = np.full(len(pos), self._n_rows)
        length = np.zeros(len(pos), np.int64)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            length = length[active] + 1
            low, high = self._prepend(
                self._symbol_of[ids[pos]], low[active], high[active]
            )
            unmatched = np.flatnonzero(~self._starts_before(low, high, pos))
            while len(unmatched):
                low[unmatched], high[unmatched], length[unmatched] = self._shorten(
                    low[unmatched], high[unmatched]
                )
                unmatched = unmatched[
                    (length[unmatched] > 0)
                    & ~self._starts_before(
                        low[unmatched], high[unmatched], pos[unmatched]
                    )
                ]
            match_lengths[pos] = length
            pos = pos - 1
        return match_lengths

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> list[np.ndarray]:
        """Return each phrase's row interval after prepending a symbol (a backward search step)."""
        first_rows = self.transform.smaller[symbols]
        return [first_rows + rank for rank in self.transform.rank(symbols, low, high)]

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bounds and prefix length of each interval's parent LCP interval."""
        boundary = np.where(self._depth[low] >= self._depth[high], low, high)
        return self._low[boundary], self._high[boundary], self._depth[boundary]

    def _starts_before(
        self, low: np.ndarray, high: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        return (high - low > 1) & (self._earliest[self._home(low, high)] < pos)

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a row index that uniquely identifies each LCP interval of two or more rows."""
        return np.where(self._depth[low] >= self._depth[high], low, high - 1)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array of adjacent suffixes.

    Each separator is treated as a distinct symbol, so comparisons never cross a passage boundary.
    """
    separator_counts = np.cumsum(text == _SEPARATOR)
    ranks = [
        np.where(
            text == _SEPARATOR, separator_counts, separator_counts[-1] + text
        ).astype(np.int32)
    ]
    while True:
        prefix_length = 2 ** (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, level_ranks in reversed(list(enumerate(ranks))):
        lcp += (
            level_ranks[suffix_array[:-1] + lcp] == level_ranks[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, lcp


def _find_nearest_smaller(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next smaller `depth` values for each position."""
    low, high = np.zeros((2, len(depth)), np.int32)
    for level in range(int(depth.max()) + 1):
        smaller = np.flatnonzero(depth < level)
        at_level = np.flatnonzero(depth == level)
        next_index = np.searchsorted(smaller, at_level)
        low[at_level], high[at_level] = smaller[next_index - 1], smaller[next_index]
    return low, high


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return `values[low:high].min()` for each range, using a sparse table built level by level."""
    minima = np.zeros(len(low), values.dtype)
    levels = np.frexp(high - low)[1] - 1
    for level in range(levels.max(initial=0) + 1):
        at_level = np.flatnonzero(levels == level)
        width = 2**level
        minima[at_level] = np.minimum(
            values[low[at_level]], values[high[at_level] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
