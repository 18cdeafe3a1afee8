"""Detect PII in a single text: contact details, account numbers and person names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

# Common given names by gender, used to trigger person name detection and as surrogates.
GIVEN_NAMES = {
    "female": """Alice Anna Carmen Charlotte Claire Elena Elizabeth Emily Emma Greta Hannah Isabel
        Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan
        Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Μαρία Σοφία""".split(),
    "male": """Antonio Carlos Charles Daniel David Diego François Hans Jacques James Javier John
        José Juan Jürgen Klaus Louis Michael Paul Peter Pierre Richard Robert Thomas William
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
        Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος""".split(),
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    "male": "Mr Herr Monsieur Señor Sr господин κύριος".split(),
    "unknown": "Dr Prof доктор".split(),
}


class Mention(NamedTuple):
    """An entity's span in a text. All variants of an entity share the same `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str


def passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def iban_mod97(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _is_card_number(digits: str) -> bool:
    """Check for a major card network's prefix and a valid Luhn check digit."""
    return bool(re.match("4|2[2-7]|3[04-8]|5[1-5]|6[0245]", digits)) and passes_luhn(
        digits
    )


def _strip_separators(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _expand_ipv6(written: str) -> str:
    """Return the full eight-group form of an IPv6 address, or an empty string if it is invalid."""
    try:
        return IPv6Address(written).exploded
    except AddressValueError:
        return ""


class _EntityFormat(NamedTuple):
    """A detection rule: `pattern`'s last group captures the entity; `value_of` normalises it."""

    kind: str
    pattern: str
    value_of: Callable[[str], str] = _strip_separators
    is_valid: Callable[[str], bool] = bool


_COUNTRY_CODE_PATTERN = r"\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?(?:\(0\) ?)?"

# Earlier formats take precedence when matches overlap.
_ENTITY_FORMATS = (
    _EntityFormat(
        "email", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})", str.lower
    ),
    _EntityFormat(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        is_valid=lambda value: iban_mod97(value) == 1,
    ),
    _EntityFormat(
        "card", r"\b(?<![0-9]\.)([2-6][0-9]{12,18})\b", is_valid=_is_card_number
    ),
    _EntityFormat(
        "card",
        r"\b([2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))\b",
        is_valid=_is_card_number,
    ),
    _EntityFormat(
        "ip_address",
        r"\b(?<![0-9]\.)([0-9]{1,3}(?:\.[0-9]{1,3}){3})\b(?!\.[0-9])",
        lambda written: ".".join(str(int(octet)) for octet in written.split(".")),
        lambda value: all(int(octet) < 256 for octet in value.split(".")),
    ),
    _EntityFormat(
        "ipv6_address",
        r"(?i)\b(?<![0-9a-f]:)([23f][0-9a-f]{3}(?:::?[0-9a-f]{1,4}){1,7})\b(?![:.]\w)",
        _expand_ipv6,
    ),
    _EntityFormat(
        "mac_address",
        r"(?i)\b(?<![0-9a-f]{2}[:-])([0-9a-f]{2}(?:[:-][0-9a-f]{2}){5})\b(?![:-]\w)",
        lambda written: _strip_separators(written).lower(),
        lambda value: not value.isdigit(),
    ),
    _EntityFormat(
        "social_security", r"\b(?<!-)([0-8][0-9]{2}-[0-9]{2}-[0-9]{4})\b(?!-)"
    ),
    _EntityFormat("phone", r"(\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{3,4})\b"),
    _EntityFormat("phone", r"\b([0-9]{3}[.-][0-9]{3}[.-][0-9]{4})\b"),
    _EntityFormat(
        "phone", rf"(?<![\w+]){_COUNTRY_CODE_PATTERN}([0-9](?:[ .-]?[0-9]){{6,11}})\b"
    ),
    _EntityFormat(
        "phone", r"\b(?<![0-9] )([2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4})\b(?! [0-9])"
    ),
)

_GENDER_BY_NAME = {
    name: gender for gender, names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_NAME_PREFIX_PATTERN = "|".join([*_GENDER_BY_TITLE, *_GENDER_BY_NAME])
_NAME_PATTERN = r"[^\W\d_]++(?:-[^\W\d_]++|['’][^\W\d_]{3,}+)*+"

# Optional initials and particles (e.g. "van") before a name part. These are not replaced.
_NAME_INFIX_PATTERN = (
    r"(?: [A-ZА-ЯΑ-Ω]\.){0,3}(?: (?:v[ao]n(?: de[nr])?|de(?: la)?|del|d[aiu]|bin))?"
)

# Matches every text that contains an entity, and is cheap to evaluate on whole columns.
PREFILTER_PATTERN = rf"@|[0-9][ .()-]*[0-9]|[0-9a-fA-F]{{2}}(?::[0-9a-fA-F:]|-..-)|(?:{_NAME_PREFIX_PATTERN})\.? "


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    covered_mask, mentions = bytearray(len(text)), []
    for mention in (*_find_structured_mentions(text), *_find_person_mentions(text)):
        if not any(covered_mask[mention.start : mention.end]):
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern, normalize, is_valid in _ENTITY_FORMATS:
        for match in re.finditer(pattern, text):
            for candidate in _iter_match_prefixes(match):
                if is_valid(value := normalize(candidate)):
                    yield Mention(
                        match.start(1), match.start(1) + len(candidate), kind, value
                    )
                    break


def _iter_match_prefixes(match: re.Match) -> Iterator[str]:
    """Yield a match, then successively shorter prefixes, in case it captured trailing words."""
    yield (candidate := match[1])
    while match.re.fullmatch(candidate := candidate.rpartition(" ")[0]):
        yield candidate


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name, and all other uses of their parts."""
    kind_by_name = {}
    for match in re.finditer(
        rf"\b({_NAME_PREFIX_PATTERN})(\.?)(?=((?:{_NAME_INFIX_PATTERN} {_NAME_PATTERN}){{1,3}}))",
        text,
    ):
        prefix, period, following_text = match.groups()
        if period and prefix in _GENDER_BY_NAME:
            continue
        names = [prefix] if prefix in _GENDER_BY_NAME else []
        n_prefix_names = len(names)
        for word in re.findall(
            rf"{_NAME_INFIX_PATTERN} ({_NAME_PATTERN})", following_text
        ):
            if not word[0].isupper() or len(word) < 2 or word in _GENDER_BY_TITLE:
                break
            names.append(word)
            if len(names) > 1 and word not in _GENDER_BY_NAME:
                break
        if len(names) > n_prefix_names:
            for given_name in names[:-1]:
                gender = _GENDER_BY_NAME.get(given_name) or _GENDER_BY_TITLE[prefix]
                if kind_by_name.get(given_name.lower()) in (None, "unknown_name"):
                    kind_by_name[given_name.lower()] = f"{gender}_name"
            kind_by_name.setdefault(names[-1].lower(), "family_name")
    for match in re.finditer(_NAME_PATTERN, text) if kind_by_name else ():
        if match[0][0].isupper() and (value := match[0].lower()) in kind_by_name:
            yield Mention(*match.span(), kind_by_name[value], value)
