"""Strict JSON handling on top of Spark's lenient parser.

`from_json` ignores content after the first value, reformats numbers, and returns nested values as
text that is indistinguishable from a string. The expressions here work around all three issues.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALAR_PREFIX = "="
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+|true|false)'


def is_json_container(text: str) -> Column:
    """True if the text is exactly one strictly valid JSON object or array.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    Trailing content can't forge the hash, so the sentinel is second only if there is none.
    """
    sentinel = f"string(xxhash64({text}))"
    parsed_array = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return F.expr(
        rf"coalesce({text} RLIKE r'\A\s*[\[{{]' AND get({parsed_array}, 1) = {sentinel}, false)"
    )


def prefix_scalars(text: Column | str) -> Column:
    """Rewrite each key and non-null scalar in valid JSON as a string starting with `SCALAR_PREFIX`.

    When the result is parsed, numbers keep their original formatting and scalars can be
    distinguished from nested values.
    """
    return F.regexp_replace(text, _SCALAR_PATTERN, f'"{SCALAR_PREFIX}$1$2"')


def parse_object_members(prefixed_json: Column | str) -> Column:
    """Parse a prefixed JSON object into a map. For duplicate keys, a lookup returns the first."""
    return F.from_json(prefixed_json, "map<string,string>")


def get_scalar_member(members: str, key: str) -> Column:
    """Return a scalar from `parse_object_members` as text; null if missing, null or nested."""
    value = f"{members}['{SCALAR_PREFIX}{key}']"
    return F.expr(
        f"IF(startswith({value}, '{SCALAR_PREFIX}'), substring({value}, 2), NULL)"
    )


def format_text_members(*columns: str) -> Column:
    """Format the non-null columns as `"name":"value",...` for `build_json_object`."""
    object_json = (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'true'))"
    )
    return F.expr(f"nullif(trim(BOTH '{{}}' FROM {object_json}), '')")


def format_nested_members(values: Mapping[str, Column]) -> list[Column]:
    """Format each already serialised JSON value as `"name":value`, propagating nulls."""
    return [F.concat(F.lit(f'"{name}":'), value) for name, value in values.items()]


def build_json_object(*members: Column) -> Column:
    """Build a JSON object from formatted members in the given order, skipping nulls."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
