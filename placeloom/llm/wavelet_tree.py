"""A wavelet tree with vectorized rank queries (Grossi, Gupta and Vitter, 2003)."""

from __future__ import annotations

import numpy as np

from placeloom.llm.batches import sizes_to_offsets

_LEAF = 0


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.size = len(bits)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits = self._words[word_indices] & ((1 << (positions & 63)) - 1).view(
            np.uint64
        )
        return self._before[word_indices] + np.bitwise_count(low_bits)


class WaveletTree:
    """A weight-balanced wavelet tree that stores a sequence in about its entropy per symbol.

    Symbols range from 0 to n, and each must occur at least once. A node splits its symbol range at
    the weighted median, so frequent symbols have short paths. A node's id is the first symbol of
    its upper half, and it stores one bit per occurrence. `smaller[c]` is the number of occurrences
    of symbols less than `c`.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        self._root, self._children = _build_weight_balanced_tree(self.smaller)
        self._starts = np.zeros(len(self.smaller), np.int64)
        levels, n_bits = [np.zeros(0, bool)], 0
        nodes = np.full(len(symbols), self._root)
        while (is_internal := nodes != _LEAF).any():
            symbols = symbols[is_internal]
            nodes = nodes[is_internal]
            node_offsets = np.flatnonzero(np.diff(nodes, prepend=_LEAF))
            self._starts[nodes[node_offsets]] = n_bits + node_offsets
            is_upper = symbols >= nodes
            levels.append(is_upper)
            n_bits += len(is_upper)
            # Stable partition, lower halves first, so each child's symbols stay contiguous.
            order = np.concatenate(
                [np.flatnonzero(~is_upper), np.flatnonzero(is_upper)]
            )
            symbols = symbols[order]
            nodes = self._children[2 * nodes + is_upper][order]
        self.bits = BitVector(np.concatenate(levels))
        self._ones_before = self.bits.ones_before(self._starts)

    def rank(self, symbols: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """For each array `pos` in `positions`, count occurrences of `symbols[i]` before `pos[i]`."""
        ranks = [np.array(pos, np.int64) for pos in positions]
        active = np.arange(len(symbols) if self._root != _LEAF else 0)
        nodes = np.full(len(active), self._root)
        while len(active):
            is_upper = (symbols[active] >= nodes).astype(np.int64)
            lower_mask = is_upper - 1
            starts = self._starts[nodes]
            base_ranks = self._ones_before[nodes]
            for rank_array in ranks:
                offsets = rank_array[active]
                n_ones = self.bits.ones_before(starts + offsets) - base_ranks
                rank_array[active] = np.abs((offsets & lower_mask) - n_ones)
            nodes = self._children[2 * nodes + is_upper]
            internal_indices = np.flatnonzero(nodes)
            active = active[internal_indices]
            nodes = nodes[internal_indices]
        return ranks


def _build_weight_balanced_tree(cum_counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the root and an array with each node's children at `2 * node` and `2 * node + 1`."""
    children = np.full(2 * len(cum_counts), _LEAF)
    low = np.array([0])
    high = np.array([len(cum_counts) - 1])
    slots = np.array([0])
    while (can_split := high - low > 1).any():
        low = low[can_split]
        high = high[can_split]
        slots = slots[can_split]
        medians = np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2)
        children[slots] = nodes = np.clip(medians, low + 1, high - 1)
        low = np.concatenate([low, nodes])
        high = np.concatenate([nodes, high])
        slots = np.concatenate([2 * nodes, 2 * nodes + 1])
    return int(children[0]), children
