"""Prune unmatched rows before a shuffle, using a Bloom filter of the other side of the join.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table. The join key
selects the block, so each row needs one lookup however many filter terms it tests. Each term takes
two bytes. A smaller size limit raises the false positive rate, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from placeloom.sources.workspace import materialise

_BLOCK_WORDS = 64
_TERMS_PER_BLOCK = 4 * _BLOCK_WORDS
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64


class FilterTerms(NamedTuple):
    """Bloom filter terms implied by a join condition.

    `of_row` and `of_probe` are SQL array expressions that overlap for every matching pair of rows.
    `compared` holds (row column, probe column) pairs of the same type, where the row column is used
    only for an equality test against the probe column.
    """

    of_row: str
    of_probe: str
    compared: tuple[tuple[str, str], ...] = ()


NO_FILTER_TERMS = FilterTerms("array(0)", "array(0)")


class BloomFilter:
    """A Bloom filter over the join `keys` and filter terms of `probes_df`, capped at `max_bytes`.

    `probes_df` is scanned twice. If all terms fit (`has_room`), the false positive rate is about
    1% per term.
    """

    def __init__(
        self,
        probes_df: DataFrame,
        keys: Sequence[str],
        max_bytes: int,
        marks: FilterTerms = NO_FILTER_TERMS,
    ):
        self._keys, self._marks = keys, marks
        key_hash = _key_hash_sql(probes_df, keys)
        column_hashes = [
            f"nvl2({probe_col}, xxhash64({probe_col}, {key_hash}), NULL)"
            for _, probe_col in marks.compared
        ]
        term_hashes = (
            f"transform({marks.of_probe}, _mark -> xxhash64({key_hash}, _mark))"
        )
        all_hashes = (
            f"concat({term_hashes}, array_compact(array({', '.join(column_hashes)})))"
        )
        self._marked = probes_df.selectExpr(
            f"{key_hash} AS key", f"explode({all_hashes}) AS hash"
        )
        max_blocks = max(max_bytes // _BLOCK_BYTES, 0)
        n_terms = (
            self._marked.agg(F.approx_count_distinct("hash")).first()[0]
            if max_blocks
            else 0
        )
        required_blocks = n_terms // _TERMS_PER_BLOCK + 1
        self._n_blocks = min(required_blocks, max_blocks)
        self.has_room = required_blocks <= max_blocks

    def sift(self, df: DataFrame, known_as: str | None = None) -> DataFrame:
        """Keep rows that share their keys and a filter term with a probe, plus false positives.

        `df` is not shuffled. If `known_as` is given, the terms that pass the filter are written to
        that column. A `compared` value that matches no probe with the same key may be set to null.
        """
        row_terms_sql = self._marks.of_row
        if not self._n_blocks:
            return df.withColumn(known_as, F.expr(row_terms_sql)) if known_as else df
        key_hash = _key_hash_sql(df, self._keys)
        blocks_df = F.broadcast(self._blocks())
        predicate_sql = f"_mark -> {_might_contain_sql(f'xxhash64({key_hash}, _mark)')}"
        join_condition = F.expr(
            f"pmod({key_hash}, {self._n_blocks}) = _block_no AND exists({row_terms_sql}, {predicate_sql})"
        )
        updated_columns = {
            row_col: F.expr(
                f"IF({_might_contain_sql(f'xxhash64({row_col}, {key_hash})')}, {row_col}, NULL)"
            )
            for row_col, _ in self._marks.compared
        }
        if known_as:
            updated_columns[known_as] = F.expr(
                f"filter({row_terms_sql}, {predicate_sql})"
            )
        if not updated_columns:
            return df.join(blocks_df, join_condition, "left_semi")
        return (
            df.join(blocks_df, join_condition)
            .withColumns(updated_columns)
            .drop(*blocks_df.columns)
        )

    def _blocks(self) -> DataFrame:
        group_exprs = [
            f"pmod(key, {self._n_blocks}) AS _block_no",
            f"{_word_index_sql('hash')} AS word_no",
        ]
        words_sql = (
            f"transform(sequence(0, {_BLOCK_WORDS - 1}), i -> coalesce(filled[i], 0L))"
        )
        return materialise(
            self._marked.groupBy(*map(F.expr, group_exprs))
            .agg(F.expr(f"bit_or({_bit_mask_sql('hash')}) AS word"))
            .groupBy("_block_no")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(word_no, word))) AS filled"
                )
            )
            .selectExpr("_block_no", f"{words_sql} AS _words")
        )


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the join keys.

    Integral keys are cast to bigint: equal values of different widths join but hash differently.
    """
    key_exprs = [
        (
            f"bigint(`{field.name}`)"
            if isinstance(field.dataType, IntegralType)
            else f"`{field.name}`"
        )
        for field in df.select(*keys).schema
    ]
    return f"xxhash64({', '.join(key_exprs)})"


def _might_contain_sql(hash_sql: str) -> str:
    return f"({_bit_mask_sql(hash_sql)} & ~_words[{_word_index_sql(hash_sql)}]) = 0"


def _word_index_sql(hash_sql: str) -> str:
    return f"int({hash_sql} & {_BLOCK_WORDS - 1})"


def _bit_mask_sql(hash_sql: str) -> str:
    """Return SQL for the mask of the three bits that a term sets in its word."""
    bits = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (16, 24, 32)
    ]
    return f"({' | '.join(bits)})"
