"""Apply byte-pair encoding (BPE) merges and compute the lookahead needed to stream them.

Lookahead is bounded for any merge list that produces each token once, before any merge uses it
(Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeloom.llm.batches import to_byte_buffers, sizes_to_offsets
from placeloom.llm.words import GOLDEN_RATIO_64

# Pieces up to this length use the vectorized merge path.
_SHORT_PIECE_BYTES = 48

_TOMBSTONE = -1
_SLOTS_PER_MERGE = 8


class MergeList:
    """BPE merges `(left, right, merged)` over the 256 base `byte_ids`, highest priority first.

    A token that starts more than `lookahead` bytes before the end of the input read so far is
    stable: no later input can change it.
    """

    def __init__(self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self.byte_ids = np.array(byte_ids, np.int64)
        self._merges = np.array(merges, np.int32).reshape(-1, 3)
        self._wall = int(max(self.byte_ids.max(), self._merges.max(initial=0))) + 1
        self._no_rank = len(merges)
        self._sizes, self.lookahead = _compute_sizes_and_lookahead(
            byte_ids, merges, self._wall
        )

    def settle(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the stable tokens of an incomplete piece, and the remaining bytes.

        Uses a sliding window of about four times `lookahead`. Less than one window remains.
        """
        stable_tokens = []
        start = 0
        window_size = 4 * (self.lookahead + 1)
        while len(data) - start >= window_size:
            end = start + window_size
            for token in self.apply(data[start:end]):
                if end - start <= self.lookahead:
                    break
                stable_tokens.append(token)
                start += self._sizes[token]
        return stable_tokens, data[start:]

    def apply(self, data: bytes) -> list[int]:
        """Tokenize one piece by repeatedly applying the highest-priority merge, leftmost first."""
        tokens = [self._wall, *self.byte_ids[list(data)].tolist(), self._wall]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        rules = self._rules
        heap = [
            (*rules[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in rules
        ]
        heapq.heapify(heap)
        while heap:
            rank, merged, pos = heapq.heappop(heap)
            if rules.get((tokens[pos], tokens[next_pos[pos]])) != (rank, merged):
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, _TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if rule := rules.get((tokens[left], tokens[next_pos[left]])):
                    heapq.heappush(heap, (*rule, left))
        return [token for token in tokens[1:-1] if token != _TOMBSTONE]

    def apply_to_all(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the concatenated tokens of complete pieces, merging each distinct piece once."""
        encoded = pieces.dictionary_encode()
        is_short = pc.binary_length(encoded.dictionary).to_numpy() <= _SHORT_PIECE_BYTES
        long_pieces = (
            self.settle(piece)
            for piece in encoded.dictionary.filter(~is_short).to_pylist()
        )
        tokens = pa.concat_arrays(
            [
                self._apply_side_by_side(encoded.dictionary.filter(is_short)),
                pa.array(
                    [head + self.apply(rest) for head, rest in long_pieces],
                    pa.list_(pa.int32()),
                ),
            ]
        )
        rows = (
            np.where(
                is_short, np.cumsum(is_short), is_short.sum() + np.cumsum(~is_short)
            )
            - 1
        )
        return tokens.take(rows[encoded.indices.to_numpy()]).flatten().to_numpy()

    def _apply_side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Vectorized `apply` over sentinel-delimited pieces, with one merge per piece per pass."""
        data, offsets = to_byte_buffers(pieces)
        tokens = np.insert(self.byte_ids[data], offsets, self._wall)
        sentinel_positions = offsets + np.arange(len(offsets))
        positions = np.arange(len(tokens))
        prev_pos, next_pos = positions - 1, positions + 1
        # Pack each pair's rank into the high 32 bits and its start position into the low 32 bits.
        merge_keys = self._ranks(tokens, np.roll(tokens, -1)) << 32 | positions
        bounds = np.column_stack([sentinel_positions[:-1], sentinel_positions[1:]])
        while len(bounds):
            min_keys = np.minimum.reduceat(merge_keys, bounds.ravel())[::2]
            active = np.flatnonzero(min_keys >> 32 < self._no_rank)
            bounds = bounds.take(active, axis=0)
            min_keys = min_keys[active]
            pos = min_keys & 0xFFFF_FFFF
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            merged = self._merges[:, 2][min_keys >> 32].astype(np.int64)
            tokens[pos], tokens[removed] = merged, _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            merge_keys[removed] = self._no_rank << 32
            merge_keys[left] = self._ranks(tokens[left], merged) << 32 | left
            merge_keys[pos] = self._ranks(merged, tokens[right]) << 32 | pos
        is_token = (tokens != _TOMBSTONE) & (tokens != self._wall)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[sentinel_positions],
            tokens[is_token].astype(np.int32),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, returning `_no_rank` for pairs with no merge."""
        pairs, table = self._hash_table
        keys = left << 32 | right
        slots = _hash_to_slots(keys, len(table))
        ranks = table[slots].astype(np.int64)
        collisions = np.flatnonzero((pairs[ranks] != keys) & (ranks != self._no_rank))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(table)
            ranks[collisions] = probed = table[slots[collisions]]
            collisions = collisions[
                (pairs[probed] != keys[collisions]) & (probed != self._no_rank)
            ]
        return ranks

    @cached_property
    def _hash_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The packed pairs indexed by rank, and an open-addressing hash table of the ranks."""
        pairs = self._merges[:, 0].astype(np.int64) << 32 | self._merges[:, 1]
        n_slots = 2 ** (_SLOTS_PER_MERGE * len(pairs) + 1).bit_length()
        table = np.full(n_slots, self._no_rank, np.int32)
        ranks = np.arange(len(pairs))
        slots = _hash_to_slots(pairs, n_slots)
        while len(ranks):
            is_free = table[slots] == self._no_rank
            table[slots[is_free]] = ranks[is_free]
            collided = table[slots] != ranks
            ranks = ranks[collided]
            slots = (slots[collided] + 1) % n_slots
        return np.append(pairs, -1), table

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (a, b): (rank, ab) for rank, (a, b, ab) in enumerate(self._merges.tolist())
        }


def _hash_to_slots(pairs: np.ndarray, n_slots: int) -> np.ndarray:
    return (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - n_slots.bit_length()).view(
        np.int64
    )


def _compute_sizes_and_lookahead(
    byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]], n_ids: int
) -> tuple[list[int], int]:
    """Return the byte length of each token and the lookahead that the merge list requires.

    A token is unstable if its presence depends on unread input. `lookaheads[t]` bounds how many
    bytes before the end of the input read so far an unstable token t can start. A merge is
    unstable if either of its inputs is, which makes all three of its tokens unstable.
    """
    sizes, lookaheads = [0] * n_ids, [0] * n_ids
    for token in byte_ids:
        sizes[token] = 1
    for left, right, merged in merges:
        if not sizes[left] or not sizes[right] or sizes[merged]:
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )
        sizes[merged] = sizes[left] + sizes[right]
        lookaheads[merged] = lookaheads[left] = max(
            lookaheads[left], sizes[left] + lookaheads[right]
        )
        lookaheads[right] = max(lookaheads[right], lookaheads[merged] - sizes[left])
    return sizes, max(lookaheads)
