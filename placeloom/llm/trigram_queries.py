"""Compile a regular expression into a trigram query that prefilters texts (Cox, 2012).

A trigram is three UTF-8 bytes, with A-Z lower-cased, packed into one integer. A query may produce
false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser
from typing import NamedTuple

# Subpatterns that exceed these limits are not fully expanded into exact strings.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 6
_MAX_REPEATS = 8


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Query, ...]


Query = int | AllOf | AnyOf

# The query for a pattern with no required trigrams: every text is a candidate.
MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Python regex compiled with `re.ASCII`."""
    return _concat_info(map(_analyze_node, regex_parser.parse(pattern, re.ASCII))).query


def trigrams_in(query: Query) -> set[int]:
    if isinstance(query, int):
        return {query}
    return set().union(*map(trigrams_in, query.parts))


class _PatternInfo(NamedTuple):
    """A subpattern's exact `strings` (None if unknown or too many) and its trigram `query`."""

    strings: set[bytes] | None
    query: Query


_UNKNOWN_INFO = _PatternInfo(None, MATCH_ALL)


def _all_of(parts: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _exact_info(strings: set[bytes]) -> _PatternInfo:
    minimal_strings = [
        s for s in sorted(strings) if not any(other in s for other in strings - {s})
    ]
    queries = (
        _all_of(int.from_bytes(s[i : i + 3]) for i in range(len(s) - 2))
        for s in minimal_strings
    )
    return _PatternInfo(strings, _any_of(queries))


def _concat_info(parts: Iterable[_PatternInfo]) -> _PatternInfo:
    strings, required = {b""}, []
    for part in parts:
        if part.strings and len(strings) * len(part.strings) <= _MAX_EXACT_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in part.strings}
        else:
            required += [_exact_info(strings).query, part.query]
            strings = part.strings or {b""}
    return (
        _PatternInfo(None, _all_of([*required, _exact_info(strings).query]))
        if required
        else _exact_info(strings)
    )


def _alternation_info(parts: list[_PatternInfo]) -> _PatternInfo:
    if all(part.strings for part in parts):
        strings = set().union(*(part.strings for part in parts))
        if len(strings) <= _MAX_EXACT_STRINGS:
            return _exact_info(strings)
    return _PatternInfo(None, _any_of(part.query for part in parts))


def _analyze_node(item: tuple) -> _PatternInfo:
    match item[0].name, item[1]:
        case "LITERAL", code:
            return _exact_info({chr(code).encode(errors="surrogatepass").lower()})
        case "RANGE", (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _alternation_info(
                [
                    _analyze_node((regex_parser.LITERAL, code))
                    for code in range(low, high + 1)
                ]
            )
        case "IN", members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _alternation_info([_analyze_node(member) for member in members])
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _exact_info({b""})
        case "SUBPATTERN", (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _concat_info(map(_analyze_node, subpattern))
        case "ATOMIC_GROUP", subpattern:
            return _concat_info(map(_analyze_node, subpattern))
        case "BRANCH", (_, branches):
            return _alternation_info(
                [_concat_info(map(_analyze_node, branch)) for branch in branches]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            info = _concat_info(map(_analyze_node, subpattern))
            if max_count <= _MAX_REPEATS:
                return _alternation_info(
                    [_concat_info([info] * n) for n in range(min_count, max_count + 1)]
                )
            return _PatternInfo(
                None, _concat_info([info] * min(min_count, _MAX_REPEATS)).query
            )
    return _UNKNOWN_INFO
