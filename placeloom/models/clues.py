"""Feature extraction for the place models. Each feature is a short `prefix:value` string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.text import match_form

# Hold out one in five labelled places from training, for evaluation.
IS_HELD_OUT = "place_key % 5 = 0"


def name_features() -> Column:
    """Return an array with one feature per distinct word in `location_name`."""
    words = F.regexp_extract_all(
        match_form("location_name"), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    return F.transform(
        F.array_distinct(words), lambda word: F.concat(F.lit("word:"), word)
    )


def value_features(*columns: str) -> Column:
    """Return an array with one `column:value` feature per non-null column."""
    features_sql = ", ".join(f"concat('{column}:', {column})" for column in columns)
    return F.expr(f"array_compact(array({features_sql}))")
