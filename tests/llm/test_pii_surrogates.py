"""Test that surrogates mask PII, preserve its format and stay unique. All PII is synthetic."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import queries
from placeloom.llm.pii_entities import (
    GIVEN_NAMES,
    PREFILTER_PATTERN,
    find_mentions,
    passes_luhn,
)
from placeloom.llm.pii_forms import generate_surrogate, detect_script, format_surrogate
from placeloom.llm.pii_surrogates import assign_surrogates, replace_entities
from tests.llm.corpora import make_documents_df
from tests.support import make_df, to_records

SECRET_KEY = b"made-up key"
PII_PATTERN = r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b4\d{15}\b"

PII_EXAMPLES = [
    ("email", "Jo.Doe7@Example.org"),
    ("email", "иван@пример.рф"),
    ("phone", "(202) 555-0143"),
    ("phone", "202.555.0143"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("social_security", "078-05-1120"),
    ("ip_address", "192.0.2.17"),
    ("ip_address", "192.000.002.017"),
    ("phone", "202 555 0143"),
    ("mac_address", "00:00:5E:00:53:AF"),
    ("mac_address", "ab-cd-ef-ab-cd-ef"),
]


def shape(text: str) -> list:
    return [(detect_script(c), c.isupper()) if c.isalnum() else c for c in text]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


def generate_surrogates(text: str, attempt: int = 0) -> list[str]:
    return [
        format_surrogate(
            text[start:end], kind, generate_surrogate(SECRET_KEY, kind, value, attempt)
        )
        for start, end, kind, value in find_mentions(text)
    ]


def test_replaces_pii_and_preserves_other_text(spark, corpus):
    texts = corpus.texts
    rows = to_records(queries.pii_surrogates(spark, corpus.folder))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    replacements = set()
    for row in rows:
        before, after = texts[row.doc_id], row.text or ""
        assert (before == after) == (row.n_replaced == 0)
        assert re.sub(r"\S*[\d@]\S*", "", before) == re.sub(r"\S*[\d@]\S*", "", after)
        match_pairs = zip(
            re.findall(PII_PATTERN, before), re.findall(PII_PATTERN, after), strict=True
        )
        replacements |= {
            (old, new)
            for old, new in match_pairs
            if not old.isdigit() or passes_luhn(old)
        }
    originals = {old for old, _ in replacements}
    surrogates = {new for _, new in replacements}
    assert (
        len(originals) == len(surrogates) == len(replacements)
        and not originals & surrogates
    )


@pytest.mark.parametrize(("kind", "written"), PII_EXAMPLES)
def test_surrogate_depends_on_key_and_preserves_kind_and_format(kind, written):
    (mention,) = find_mentions(f"See {written}.")
    assert mention[:3] == (4, 4 + len(written), kind)
    surrogate = format_surrogate(
        written, kind, generate_surrogate(SECRET_KEY, kind, mention.value, 0)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [detected[:3] for detected in find_mentions(f"See {surrogate}.")] == [
        mention[:3]
    ]
    assert generate_surrogate(
        b"other key", kind, mention.value, 0
    ) != generate_surrogate(SECRET_KEY, kind, mention.value, 0)


def test_ignores_values_that_only_resemble_pii():
    text = "4111111111111112, 1.2.3.4.5, 300.1.1.1, 2024-01-15, 0.4111111111111111, @home, Mary had"
    assert find_mentions(text) == []
    assert passes_luhn("2900000000000007") and find_mentions("2900000000000007") == []


def test_timestamps_and_scoped_names_are_not_detected_as_addresses():
    assert (
        find_mentions("12:30:45, 2024:10:15, 24-01-15-10-30-00, std::face, a::b") == []
    )


@pytest.mark.parametrize("after", ["BANK", "2024", "EURO 2024 12"])
def test_iban_match_excludes_trailing_alphanumeric_groups(after):
    assert extract_mentions(f"BE68 5390 0754 7034 {after}") == [
        ("iban", "BE68 5390 0754 7034")
    ]


def test_trunk_prefix_does_not_change_phone_surrogate():
    first, second = generate_surrogates("+44 (0)20 7946 0958 or +44 20 7946 0958")
    assert first == second != "20 7946 0958"


@pytest.mark.parametrize("attempt", [0, 20])
def test_equivalent_ipv6_notations_map_to_same_address(attempt):
    notations = ["2001:db8::a:1", "2001:DB8:0:0:0:0:A:1", "2001:0db8:0000::000a:0001"]
    surrogates = generate_surrogates(", ".join(notations), attempt)
    assert [address.count(":") for address in surrogates] == [
        address.count(":") for address in notations
    ]
    values = [
        mention.value
        for mention in find_mentions(" ".join([*surrogates, notations[0]]))
    ]
    assert values[0] == values[1] == values[2] != values[3]


def test_detects_family_names_after_initials_and_particles():
    assert extract_mentions("Mr. John Q. Tolvik") == [
        ("male_name", "John"),
        ("family_name", "Tolvik"),
    ]
    assert extract_mentions("Ms van der Tol, Dr. A. B. Ulm") == [
        ("family_name", n) for n in ("Tol", "Ulm")
    ]
    assert extract_mentions("Mr Tolvik de facto left") == [("family_name", "Tolvik")]


def test_later_title_resolves_gender_for_all_mentions():
    assert (
        extract_mentions("Dr Alex Roe, or Mr Alex Roe").count(("male_name", "Alex"))
        == 2
    )


def test_gendered_family_name_forms_share_surrogate_stem():
    feminine, masculine = generate_surrogates("госпожа Иванова и господин Иванов")
    assert feminine == masculine + "а"
    feminine, masculine = generate_surrogates("κυρία Παπαδοπούλου, κύριος Παπαδόπουλος")
    assert feminine + "ς" == masculine


def test_phone_surrogate_gains_digit_only_after_64_attempts():
    (same_length,), (extended,) = (
        generate_surrogates("+1 555-0143", attempt) for attempt in (63, 64)
    )
    assert re.fullmatch(r"\d{3}-\d{4}", same_length) and re.fullmatch(
        r"\d{3}-\d{5}", extended
    )


FRAGMENTS = [example for _, example in PII_EXAMPLES] + [
    *" .:-@+0aİß李",
    "Mr ",
    "Анна ",
    "ffff::",
    "Ab",
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.integers(0, 255))
def test_text_with_mentions_passes_prefilter_and_yields_surrogates(text, attempt):
    if surrogates := generate_surrogates(text, attempt):
        assert (
            all(surrogates)
            and pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
        )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    rows = [
        (1, "Mary Jones met Peter Jones. Ms Jones left; Mary's JONES sign stayed."),
        (2, "Ольга Иванова и Павел Петров"),
        (3, "Dr. Jones: +1 (202) 555-0143 or 202-555-0143 or +12025550143"),
    ]
    texts = {
        row.doc_id: row.text
        for row in to_records(
            replace_entities(make_documents_df(spark, rows), SECRET_KEY)
        )
    }
    names_pattern = r"(\w+) (\w+) met (\w+) \2\. Ms \2 left; \1's (\w+) sign stayed\."
    female_name, family_name, male_name, upper_family_name = re.fullmatch(
        names_pattern, texts[1]
    ).groups()
    assert (
        female_name in set(GIVEN_NAMES["female"]) - {"Mary"}
        and detect_script(female_name) == "LATIN"
    )
    assert (
        male_name in set(GIVEN_NAMES["male"]) - {"Peter"}
        and upper_family_name == family_name.upper() != "JONES"
    )

    female_name, male_name = re.fullmatch(
        "([А-я]+) [А-я]+ова и ([А-я]+) [А-я]+ов", texts[2]
    ).groups()
    assert female_name in GIVEN_NAMES["female"] and male_name in GIVEN_NAMES["male"]
    phones_pattern = (
        rf"Dr\. {family_name}: \+1 \((\d+)\) (\d+)-(\d+) or \1-\2-\3 or \+1\1\2\3"
    )
    assert re.fullmatch(phones_pattern, texts[3]) and "0143" not in texts[3]


def test_resolves_surrogate_collisions_in_dense_value_spaces(spark, without_broadcasts):
    entities = [("ip_address", ".".join(str(n))) for n in range(1111, 4000)]
    entities += [("email", f"{letter}@a.io") for letter in "aeiou"]
    entities += [
        ("ipv6_address", f"fe80{':0000' * 6}:000{digit:x}") for digit in range(16)
    ]
    entities += [("female_name", name.lower()) for name in GIVEN_NAMES["female"]]
    entities_df = make_df(spark, "kind string, value string", entities * 2)
    surrogate_by_value = {
        row.value: row.surrogate
        for row in to_records(assign_surrogates(entities_df, SECRET_KEY))
    }
    assert len(
        {generate_surrogate(SECRET_KEY, *entity, 0) for entity in entities}
    ) < len(entities)
    assert (
        len(surrogate_by_value)
        == len(set(surrogate_by_value.values()) - set(surrogate_by_value))
        == len(entities)
    )


def test_reports_spans_with_duplicate_rows_null_ids_and_column_collisions(spark):
    text = "é Mr Li at 192.0.2.17"
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    docs_df = make_documents_df(spark, rows, "spans", "kind", "_row", "_mentions")
    result_rows = to_records(
        replace_entities(docs_df, SECRET_KEY, carry=["spans", "kind"])
    )
    changed_rows = [row for row in result_rows if row.spans]
    assert {(row.doc_id, row.text) for row in result_rows if not row.spans} == {
        (2, None),
        (3, ""),
    }
    assert len(changed_rows) == 3 and len({row.text for row in changed_rows}) == 1
    name, address = (
        changed_rows[0].text[span["start"] : span["end"]]
        for span in changed_rows[0].spans
    )
    assert changed_rows[0].text == f"é Mr {name} at {address}" != text
