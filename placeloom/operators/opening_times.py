"""Parse `operation_hours` into weekly opening intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from placeloom.functions.binding import evaluate_once
from placeloom.functions.hours import parse_day_schedules, weekly_intervals
from placeloom.operators.joins import materialize_and_join


def with_intervals(df: DataFrame) -> DataFrame:
    """Add `intervals` (see `hours.weekly_intervals`); empty or null for missing or invalid hours.

    Many places have identical hours, so each distinct value is parsed once and joined back.
    """
    schedules = (
        df.select("operation_hours")
        .distinct()
        .withColumn("days", evaluate_once(parse_day_schedules("operation_hours")))
        .select("operation_hours", weekly_intervals("days").alias("intervals"))
    )
    return materialize_and_join(df, schedules, "operation_hours", "left")
