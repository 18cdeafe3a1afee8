"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `body` with `name` bound to the SQL expression `value`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Spark doesn't inline it into every downstream filter."""
    return F.explode(F.array(value))
