import json
import math
import re

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def form(text):
    return None if text is None else text.rstrip(" ").lower()


def normalise_all(*texts) -> tuple:
    return tuple(map(form, texts))


def is_blank(text) -> bool:
    return not form(text)


def nulls_first_key(values) -> list:
    return [(value is not None, value) for value in values]


def parse_number(text):
    if (
        text is not None
        and re.fullmatch(f" *{NUMBER_PATTERN} *", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    return None


def parse_strict_json(text, **hooks):
    """Parse JSON, keeping the first value of any duplicate key. Return None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    def deduplicate_keys(pairs):
        return {key: next(v for k, v in pairs if k == key) for key, _ in pairs}

    try:
        return json.loads(
            text or "",
            parse_constant=reject_constant,
            object_pairs_hook=deduplicate_keys,
            **hooks,
        )
    except ValueError:
        return None


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def parse_weekly_intervals(hours) -> set[tuple[int, int, int]]:
    def parse_minutes(time):
        match = isinstance(time, str) and re.fullmatch(
            "([0-9]{1,2}):([0-5][0-9])", time
        )
        minutes = int(match[1]) * 60 + int(match[2]) if match else math.inf
        return minutes if minutes <= 1440 else None

    schedule = parse_strict_json(hours)
    intervals = set()
    for weekday, day_name in enumerate("Mon Tue Wed Thu Fri Sat Sun".split(), 1):
        spans = schedule.get(day_name) if isinstance(schedule, dict) else None
        for span in spans if isinstance(spans, list) else []:
            times = list(map(parse_minutes, span)) if isinstance(span, list) else []
            if len(times) == 2 and None not in times:
                intervals.add(
                    (weekday, times[0], times[1] + 1440 * (times[1] <= times[0]))
                )
    return intervals
