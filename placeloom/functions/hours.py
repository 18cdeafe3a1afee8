"""Parse opening hours like `{"Mon":[["8:00","12:00"],["18:00","2:00"]],"Sun":[]}` to intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.binding import let
from placeloom.functions.json_text import (
    SCALAR_PREFIX,
    is_json_container,
    prefix_scalars,
    parse_object_members,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

_TIME_PATTERN = rf'"{SCALAR_PREFIX}(?:(?:[01]?\d|2[0-3]):[0-5]\d|24:00)"'
_TIME_RANGE_PATTERN = rf"\A\[\s*{_TIME_PATTERN}\s*,\s*{_TIME_PATTERN}\s*\]\z"


def parse_day_schedules(hours: str) -> Column:
    """Parse opening hours into a map by day; null unless they are a strictly valid JSON object."""
    is_object = F.expr(rf"{hours} RLIKE r'\A\s*\{{'") & is_json_container(hours)
    return F.when(is_object, parse_object_members(prefix_scalars(hours)))


def weekly_intervals(schedules: str) -> Column:
    """Convert `parse_day_schedules` output to distinct weekly intervals.

    Each interval is a `struct<weekday, open_minute, close_minute>`. Minutes count from the
    weekday's midnight, so a range that closes at or before its opening time runs past 1440.
    Entries that aren't a pair of times are skipped.
    """
    day_schedules = ", ".join(
        f"{schedules}['{SCALAR_PREFIX}{day}']" for day in WEEKDAYS
    )
    open_minute = "(t[0] * 60 + t[1])"
    close_minute = "(t[2] * 60 + t[3])"
    interval = let(
        "t",
        r"CAST(regexp_extract_all(span, r'\d+', 0) AS array<int>)",
        f"""named_struct(
            'weekday', day + 1,
            'open_minute', {open_minute},
            'close_minute', {close_minute} + IF({close_minute} <= {open_minute}, {MINUTES_PER_DAY}, 0))""",
    )
    return F.expr(f"""
        array_distinct(flatten(transform(array({day_schedules}), (spans, day) ->
            transform(
                filter(IF(startswith(spans, '['), from_json(spans, 'array<string>'), array()),
                       span -> span RLIKE r'{_TIME_RANGE_PATTERN}'),
                span -> {interval}))))""")


def minute_of_week(timestamp: str) -> Column:
    """Return minutes since Monday 0:00 UTC in any session time zone. The epoch is a Thursday."""
    epoch_minutes = f"floor(unix_seconds({timestamp}) / 60)"
    return F.expr(
        f"int(pmod({epoch_minutes} + {3 * MINUTES_PER_DAY}, {MINUTES_PER_WEEK}))"
    )


def is_open(intervals: str, minute: str) -> Column:
    """True if any interval covers a `minute_of_week`. Intervals wrap from Sunday into Monday."""
    minutes_since_open = (
        f"{minute} - (span.weekday - 1) * {MINUTES_PER_DAY} - span.open_minute"
    )
    return F.expr(
        f"""
        exists({intervals}, span ->
            pmod({minutes_since_open}, {MINUTES_PER_WEEK}) < span.close_minute - span.open_minute)"""
    )
