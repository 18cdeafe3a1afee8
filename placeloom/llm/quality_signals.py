"""Document-level text statistics used as signals for quality filtering."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import to_byte_buffers, map_texts, segment_sums
from placeloom.llm.words import GOLDEN_RATIO_64, Words, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_capitals",
    "n_digits",
]


def text_signals(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return `doc_id`, the counts below and `base_failed` for each row. Null text counts as empty.

    - `n_words` and `word_chars`, the number of code points in those words
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` (A-Z) and `n_digits` (0-9)
    - `n_lines`: non-blank lines, of which `n_dup_lines` duplicate an earlier line
    - `n_repeat_words`: words in any 8-word window that occurs more than once in the text
    - `n_echo_words`: words identical to the preceding word

    `base_failed` flags texts with fewer than 20 words or over 30% of words in repeated windows.
    """
    signal_schema = ", ".join(f"{name} bigint" for name in SIGNAL_COLUMNS)
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    signals = map_texts(docs, _compute_signals, signal_schema, ["doc_id", *carry])
    return signals.withColumn("base_failed", F.expr(failure_condition))


def _compute_signals(texts: pa.StringArray) -> list[np.ndarray]:
    words = Words(texts)
    data, offsets = to_byte_buffers(texts)
    raw_bytes = data.tobytes()

    def count_chars(characters: bytes) -> np.ndarray:
        mask = raw_bytes.translate(bytes(byte in characters for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    pair_starts = words.window_starts(2)
    pair_starts = pair_starts[words.ids[pair_starts] == words.ids[pair_starts + 1]]
    counts = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(b" \t\n\v\f\r"),
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
        "n_lines": n_lines,
        "n_echo_words": np.bincount(words.owners[pair_starts], minlength=len(texts)),
        "n_capitals": count_chars(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": count_chars(b"0123456789"),
    }
    return [counts[name] for name in SIGNAL_COLUMNS]


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    distinct_line_rows = np.unique(line_rows << 32 | line_ids) >> 32
    return np.bincount(line_rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within their text. Hash matches are verified by word id."""
    starts = words.window_starts(REPEAT_WINDOW)
    rows = words.owners[starts].astype(np.uint64)
    starts = starts[
        _duplicate_mask(
            window_hashes(words.ids, REPEAT_WINDOW)[starts] + rows * GOLDEN_RATIO_64
        )
    ]
    windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    windows[:, -1] = words.owners[starts]
    for shift in range(REPEAT_WINDOW):
        windows[:, shift] = words.ids[starts + shift]
    starts = starts[
        _duplicate_mask(windows.view(f"V{4 * (REPEAT_WINDOW + 1)}").ravel())
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return is_repeated


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate
