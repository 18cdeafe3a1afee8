"""Credential detection and redaction, using a trigram index to prefilter texts for regex matching."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import build_output_schema
from placeloom.llm.trigram_index import build_index, candidate_positions
from placeloom.llm.trigram_queries import build_trigram_query, trigrams_in
from placeloom.sources.workspace import materialise

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that flags capture `group` as a secret if it has at least `min_length` characters.

    Patterns use Python syntax with ASCII character classes and case folding. Matches are leftmost
    and non-overlapping. The reported span covers the group or, with `whole_match`, the entire
    match, including context such as the name the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[\w\s+/=\\:,.()]++|-(?!-))++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{82})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]*+:([^\s/@]{4,}+)@", group=1),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports cover the whole assignment, whereas redaction preserves the variable name.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    redact_with: str | None = None,
    carry: Sequence[str] = (),
    write_index: bool = False,
) -> DataFrame:
    """Index the documents on the trigrams that the rules require, then run `scan_index`.

    Running both steps in one task needs two Python workers. On memory-constrained executors, set
    `write_index` to materialise the index to disk between the steps.
    """
    trigrams = set().union(
        *(trigrams_in(build_trigram_query(rule.pattern)) for rule in rules)
    )
    index = build_index(docs, trigrams, carry)
    return scan_index(materialise(index) if write_index else index, rules, redact_with)


def scan_index(
    index: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    redact_with: str | None = None,
) -> DataFrame:
    """Return `doc_id` and secret `spans` for each indexed row, including duplicates and null ids.

    A span has a `kind` and `start` and `end` offsets in code points (end exclusive). Spans are
    sorted by start, then by rule order; spans from different rules may overlap. Null and empty
    texts have no spans. If `redact_with` is set, the output also includes `text` with each group
    of overlapping spans replaced by that string. Null text stays null.

    Each rule runs only on the candidates from its trigram query, or on all documents if it has no
    required trigram.
    """
    documents = index.selectExpr("inline(documents)").drop("text")
    added_schema = (
        _SPANS_SCHEMA if redact_with is None else f"{_SPANS_SCHEMA}, text string"
    )
    passthrough_columns, schema = build_output_schema(
        documents, documents.columns, added_schema
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, candidates in zip(*batch.columns):
                rows = pa.RecordBatch.from_struct_array(segment.values)
                texts = rows["text"].to_pylist()
                spans = _matches(texts, rules, candidates.as_py())
                columns = [
                    *rows.select(passthrough_columns).columns,
                    pa.array(spans, pa.list_(_SPAN_TYPE)),
                ]
                if redact_with is not None:
                    redacted = [
                        _redact_text(*pair, redact_with) for pair in zip(texts, spans)
                    ]
                    columns.append(pa.array(redacted, pa.string()))
                yield pa.record_batch(columns, schema.names)

    rule_candidates = F.array(
        *(candidate_positions(build_trigram_query(rule.pattern)) for rule in rules)
    )
    return index.select("documents", rule_candidates.alias("candidates")).mapInArrow(
        verify_candidates, schema
    )


def _matches(
    texts: list[str | None], rules: Sequence[SecretRule], candidates: list[list[int]]
) -> list[list[tuple[str, int, int]]]:
    spans = [[] for _ in texts]
    for rule, positions in zip(rules, candidates):
        pattern = re.compile(rule.pattern, re.ASCII)
        for position in positions:
            for match in pattern.finditer(texts[position] or ""):
                start, end = match.span(rule.group)
                if end - start >= rule.min_length:
                    span = match.span() if rule.whole_match else (start, end)
                    spans[position].append((rule.kind, *span))
    return [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]


def _redact_text(
    text: str | None, spans: list[tuple[str, int, int]], replacement: str
) -> str | None:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
