"""Test indexed secret scanning against a full regex scan. All credentials are synthetic."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import queries
from placeloom.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    scan_index,
)
from placeloom.llm.trigram_index import build_index, candidate_positions
from placeloom.llm.trigram_queries import MATCH_ALL, AllOf, build_trigram_query
from placeloom.sources.workspace import materialise
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, get_physical_plan, to_records

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_scan_result(text: str) -> tuple:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans_by_kind = {
        "assign": [m.span() for m in assignments if len(m[2]) >= 8],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (s, i, f"{kind}:{s}:{e}")
        for i, kind in enumerate(spans_by_kind)
        for s, e in spans_by_kind[kind]
    ]
    serialized_spans = ",".join(span for *_, span in sorted(spans))
    return (
        *map(len, spans_by_kind.values()),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(text: str, query) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, p) for p in query.parts
    )


def test_spans_match_full_scan(spark, corpus):
    expected = [(i, *expected_scan_result(text)) for i, text in corpus.texts.items()]
    assert_same_rows(queries.secret_scan(spark, corpus.folder), expected)


def test_assignment_span_covers_full_match_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ["😀 Token = '" + "ab" * 16 + "'", "password = short", None]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:2:43,hex:11:43"
    no_findings = (0, 0, 0, sha256(b"").hexdigest(), "")
    assert_same_rows(
        queries.secret_scan(spark, str(tmp_path)),
        [
            (
                0,
                1,
                0,
                1,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            ),
            (1, *no_findings),
            (2, *no_findings),
        ],
    )


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "é", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\w"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner.filter(str.isascii)),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,3}"])
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.data(), REGEX_STRATEGY)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABCé "))
    assert matches_query(text, build_trigram_query(pattern))


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_materialized_index_prunes_candidates_and_supports_new_rules(spark):
    texts = ["pin: 1234", "PIN:", "spin", "pi", "n: 1234", None, "puk: 5678"]
    index_df = materialise(
        build_index(make_documents_df(spark, enumerate(texts)).coalesce(1))
    )
    rule = SecretRule("pin", "(?:pin|puk): ?([0-9]+)", group=1)
    assert sorted(
        index_df.select(candidate_positions(build_trigram_query(rule.pattern))).first()[
            0
        ]
    ) == [0, 1, 6]
    findings_df = scan_index(index_df, [rule]).selectExpr("doc_id", "inline(spans)")
    assert_same_rows(findings_df, [(0, "pin", 5, 9), (6, "pin", 5, 9)])


def test_detects_each_known_secret_format_without_shuffle(spark):
    samples = [
        "-----BEGIN EC PRIVATE KEY-----\nTUFERSBVUA==\n-----END EC PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "sk_live_" + "X" * 16,
        "AIza" + "X" * 35,
        "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "Authorization: Bearer " + "X" * 16,
        "ftp://someone:XXXXXX@example.com",
    ]
    findings_df = find_secrets(make_documents_df(spark, enumerate(samples)))
    assert "Exchange" not in get_physical_plan(findings_df)
    kinds_df = findings_df.selectExpr("doc_id", "explode(spans.kind)")
    assert_same_rows(kinds_df, enumerate(rule.kind for rule in FORMAT_RULES))


def test_redacts_escaped_and_encrypted_keys_and_password_only_urls(spark):
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    cases = [
        (
            '"key": "{}"',
            r"-----BEGIN PRIVATE KEY-----\nTUFERQ==\n-----END PRIVATE KEY-----",
        ),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{headers}\nVVA=\n-----END RSA PRIVATE KEY-----",
        ),
        (
            "{}",
            "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVVA=\n-----END PGP PRIVATE KEY BLOCK-----",
        ),
        ("use {} here", "github_pat_" + "X" * 82),
        ("redis://:{}@example.com", "XXXXXX"),
    ]
    docs_df = make_documents_df(
        spark, enumerate(template.format(secret) for template, secret in cases)
    )
    expected = enumerate(template.format("#") for template, _ in cases)
    assert_same_rows(
        find_secrets(docs_df, redact_with="#").select("doc_id", "text"), expected
    )


def test_redaction_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    secret_text = "é token=Z" + "ab" * 20 + "Z, AKIA" + "Q" * 12
    docs_df = make_documents_df(
        spark,
        [(1, secret_text), (1, secret_text), (None, "clean"), (2, None)],
        "spans",
        "postings",
    )
    redacted_df = find_secrets(docs_df, redact_with="#", carry=["spans"])
    assert_same_rows(
        [(row.doc_id, row.text, len(row.spans)) for row in to_records(redacted_df)],
        [
            (1, "é token=#, #", 3),
            (1, "é token=#, #", 3),
            (None, "clean", 0),
            (2, None, 0),
        ],
    )
