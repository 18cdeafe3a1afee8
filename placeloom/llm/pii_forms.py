"""Generate format-preserving PII surrogates and format them to match the original mention."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from random import Random

from placeloom.llm.pii_entities import GIVEN_NAMES, iban_mod97, passes_luhn

# After this many attempts, lengthen or relax the format in case all same-size surrogates are taken.
_STRICT_ATTEMPTS = 8

# Lengthening a phone number changes its format, so allow many more attempts first.
_STRICT_PHONE_ATTEMPTS = 64

# Consonants and vowels used to generate synthetic names, by script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφχ", "αειο"),
}

# (female, male) suffixes for given names and family names, by script.
_GIVEN_NAME_SUFFIXES = {
    "LATIN": ("a", "o"),
    "CYRILLIC": ("ина", "ислав"),
    "GREEK": ("ία", "ίας"),
}
_FAMILY_NAME_SUFFIXES = {
    "LATIN": ("er", "er"),
    "CYRILLIC": ("ова", "ов"),
    "GREEK": ("άκη", "άκης"),
}

# Unaccented suffixes that distinguish the female and male forms of a family name.
_GENDERED_SUFFIX_PATTERN = "(ая|ий|ой|а|ος|ου|ης|ας|η|α)$"


def generate_surrogate(secret_key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity value. Without the key, it reveals only the format."""
    rng = _make_keyed_rng(
        secret_key, kind, _stem(value) if kind == "family_name" else value, attempt
    )
    relaxation_level = (attempt // _STRICT_ATTEMPTS).bit_length()
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            domain_name, _, tld = domain.rpartition(".")
            domain_name = _randomize_characters(
                domain_name, _make_keyed_rng(secret_key, "domain", domain, 0)
            )
            return f"{_randomize_characters(local_part + '0' * relaxation_level, rng)}@{domain_name}.{tld}"
        case "card":
            payload = value[:2] + _randomize_characters(value[2:-1], rng)
            return next(
                payload + digit
                for digit in string.digits
                if passes_luhn(payload + digit)
            )
        case "iban":
            account = _randomize_characters(value[4:], rng)
            return (
                f"{value[:2]}{98 - iban_mod97(f'{value[:2]}00{account}'):02}{account}"
            )
        case "ip_address":
            range_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
            ranges = [
                (1, 223) if relaxation_level else range_by_width[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in ranges)
        case "ipv6_address":
            return _generate_ipv6_address(value, rng, is_loose=relaxation_level > 0)
        case "mac_address":
            alphabets = (string.digits if c.isdigit() else "abcdef" for c in value)
            return "".join(map(rng.choice, alphabets))
        case "social_security":
            area, group, serial = (
                rng.randint(1, max_value) for max_value in (665, 99, 9999)
            )
            return f"{area:03}{group:02}{serial:04}"
        case "phone":
            first_digit = value[0] if value[0] in "01" else rng.choice("23456789")
            return first_digit + _randomize_characters(
                value[1:] + "0" * (attempt // _STRICT_PHONE_ATTEMPTS), rng
            )
    return _generate_name(kind, value, rng, relaxation_level)


def format_surrogate(mention_text: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the separators or casing of the original mention."""
    if kind == "ip_address":
        return ".".join(
            map(_match_zero_padding, mention_text.split("."), surrogate.split("."))
        )
    if kind in ("ipv6_address", "mac_address") and mention_text.isupper():
        surrogate = surrogate.upper()
    if kind == "ipv6_address":
        old_groups = mention_text.split(":")
        new_groups = surrogate.split(":")
        if "" in old_groups:
            gap_index = old_groups.index("")
            del new_groups[gap_index : gap_index + len(new_groups) - len(old_groups)]
        return ":".join(
            old and _match_zero_padding(old, new)
            for old, new in zip(old_groups, new_groups)
        )
    if kind == "email":
        cased_chars = (
            new.upper() if old.isupper() else new
            for old, new in zip(mention_text, surrogate)
        )
        return "".join(cased_chars) + surrogate[len(mention_text) :]
    if kind.endswith("_name"):
        return surrogate.upper() if mention_text.isupper() else surrogate.title()
    characters = iter(surrogate)
    return "".join(
        [
            *(next(characters) if old.isalnum() else old for old in mention_text),
            *characters,
        ]
    )


def detect_script(text: str) -> str:
    """Return the script of the first character, taken from its Unicode name."""
    return unicodedata.name(text[0], "UNNAMED").split()[0]


def _make_keyed_rng(secret_key: bytes, kind: str, value: str, attempt: int) -> Random:
    return Random(
        hmac.digest(secret_key, f"{kind}:{attempt}:{value}".encode(), "sha256")
    )


def _match_zero_padding(old: str, new: str) -> str:
    """Zero-pad `new` to the width of `old` if `old` has leading zeros; otherwise strip them."""
    return new.lstrip("0").zfill(len(old) if old.startswith("0") else 1)


def _generate_ipv6_address(value: str, rng: Random, is_loose: bool) -> str:
    """Generate an IPv6 address, keeping zero groups so it can be compressed like the original."""
    first_group, *groups = value.split(":")
    widths = [len(group.lstrip("0")) for group in groups]
    group_values = [
        n and rng.randrange(16 ** (n - 1), 16 ** (4 if is_loose else n)) for n in widths
    ]
    network_prefix = rng.randrange(0x2000, 0x4000) if is_loose else int(first_group, 16)
    return ":".join(f"{number:04x}" for number in [network_prefix, *group_values])


def _stem(family_name: str) -> str:
    unaccented = unicodedata.normalize("NFD", family_name).replace(
        "\N{COMBINING ACUTE ACCENT}", ""
    )
    return re.sub(
        _GENDERED_SUFFIX_PATTERN, "", unicodedata.normalize("NFC", unaccented)
    )


def _generate_name(kind: str, value: str, rng: Random, relaxation_level: int) -> str:
    script, gender = detect_script(value), kind.removesuffix("_name")
    if script not in _LETTERS_BY_SCRIPT:
        return _randomize_characters(value + value[-1] * relaxation_level, rng)
    if gender == "family":
        is_female = value.endswith(("а", "я", "α", "ά", "η", "ή", "ου", "ού"))
        suffixes = _FAMILY_NAME_SUFFIXES[script]
    else:
        gender = rng.choice(list(GIVEN_NAMES)) if gender == "unknown" else gender
        is_female = gender == "female"
        suffixes = _GIVEN_NAME_SUFFIXES[script]
        if not relaxation_level and "-" not in value:
            return rng.choice(
                [n for n in GIVEN_NAMES[gender] if detect_script(n) == script]
            ).lower()
    consonants, vowels = _LETTERS_BY_SCRIPT[script]
    alphabets = [consonants, vowels] * (2 + relaxation_level // 2) + [consonants]
    suffix = suffixes[0] if is_female else suffixes[1]
    return "-".join(
        "".join(map(rng.choice, alphabets)) + suffix for _ in value.split("-")
    )


def _randomize_characters(text: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_alphabet(character)) for character in text)


def _replacement_alphabet(character: str) -> str:
    """Return letters or digits of the same script and case; other characters map to themselves."""
    for alphabet in (
        string.digits,
        "aeiou",
        "bcdfghjklmnpqrstvwxyz",
        string.ascii_uppercase,
    ):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~0x3F, (ord(character) | 0x3F) + 1))
    char_class = unicodedata.category(character), detect_script(character)
    return "".join(
        c for c in block if (unicodedata.category(c), detect_script(c)) == char_class
    )
