"""Text helpers shared by all jobs: normalisation, blank checks, hashing and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantifiers here and in the other grammars are possessive, so Java matches long strings in one
# pass, without backtracking or deep recursion.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def match_form(text: Column | str) -> Column:
    """Normalise text for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def normalized_columns(**columns: str) -> dict[str, Column]:
    """Map new names to normalised columns for `withColumns`: `normalized_columns(id_form="id")`."""
    return {name: match_form(column) for name, column in columns.items()}


def is_blank(text: str) -> Column:
    """True if the text is null, empty or contains only spaces."""
    return F.expr(f"coalesce(rtrim({text}), '') = ''")


def is_not_blank(text: str) -> Column:
    """True for text that isn't blank."""
    return F.expr(f"coalesce(rtrim({text}), '') != ''")


def hash_key(*values: str) -> Column:
    """Hash values into a compact, collision-resistant key for grouping and joining."""
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(values)})), 224))")


def decimal_number(text: str) -> Column:
    """Parse text as a finite decimal number, or return null. A plain cast would accept 'NaN'."""
    number = f"try_cast({text} AS double)"
    return F.expr(
        rf"IF({text} RLIKE r'\A *{DECIMAL_PATTERN} *\z' AND abs({number}) < double('inf'), {number}, NULL)"
    )
