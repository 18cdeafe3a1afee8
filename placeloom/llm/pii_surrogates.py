"""Pseudonymise PII with format-preserving surrogates, consistently across a corpus.

Surrogates are derived from a secret key, so all mentions of an entity get the same one. They are
then checked for collisions with each other and with every real entity in the corpus, so distinct
entities stay distinct and no real value is used as a surrogate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.batches import map_rows, map_texts
from placeloom.llm.pii_entities import PREFILTER_PATTERN, find_mentions
from placeloom.llm.pii_forms import generate_surrogate, format_surrogate
from placeloom.operators.joins import anti_join, materialize_and_join
from placeloom.operators.ordering import top_n_per_group
from placeloom.sources.workspace import materialise, materialise_with_metrics

_ENTITY_COLUMNS = ["kind", "value"]

# Inclusive range of attempt numbers for each pass. Later passes retry only unassigned entities.
_ATTEMPT_RANGES = [
    (0, 0),
    (1, 15),
    *((first, first + 15) for first in range(16, 256, 16)),
]

_MENTIONS_SCHEMA = (
    "_mentions array<struct<start: int, end: int, kind: string, value: string>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]


def replace_entities(
    docs_df: DataFrame, secret_key: bytes, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text`, and the surrogates' `spans` for every row.

    Detects email, IP and MAC addresses; phone, card, IBAN and social security numbers; and names
    that start with a title or common given name. Surrogates preserve each mention's separators,
    casing and script, the gender of a name, and check digit validity. Given and family names are
    replaced separately, so "Mary Jones" and a later "Ms Jones" still refer to the same person.
    Barring a collision, the female and male forms of a family name get the same stem.

    Texts without entities, including null or empty ones, are returned unchanged with no spans.
    Duplicate rows and null ids are processed like any other row.
    """
    detected_df = map_texts(
        docs_df, _detect_mentions, _MENTIONS_SCHEMA, ["doc_id", *carry, "text"]
    )
    pii_docs_df = materialise(
        detected_df.where("size(_mentions) > 0").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    entities_df = pii_docs_df.selectExpr(
        "_row",
        "inline(array_distinct(transform(_mentions, m -> struct(m.kind, m.value))))",
    )
    row_surrogates_df = (
        materialize_and_join(
            entities_df, assign_surrogates(entities_df, secret_key), _ENTITY_COLUMNS
        )
        .groupBy("_row")
        .agg(F.expr("collect_list(struct(kind, value, surrogate)) AS _surrogates"))
    )
    replaced_df = map_rows(
        pii_docs_df.join(row_surrogates_df, "_row"),
        _replace_mentions,
        f"text string, spans {_SPANS_TYPE}",
        ["doc_id", *carry],
    )
    unchanged_df = detected_df.where("size(_mentions) = 0").withColumn(
        "spans", F.array().cast(_SPANS_TYPE)
    )
    return replaced_df.union(unchanged_df.select(replaced_df.columns))


def assign_surrogates(entities_df: DataFrame, secret_key: bytes) -> DataFrame:
    """Return `(kind, value, surrogate)` for each distinct entity.

    Surrogates are unique and never equal a real value. Collisions are resolved in favour of the
    earliest attempt, then the smallest entity. Raises `ValueError` if a format runs out of unused
    values.
    """

    @F.udf("string", useArrow=True)
    def generate_candidate(kind, value, attempt):
        return generate_surrogate(secret_key, kind, value, attempt)

    pending_df, metrics = materialise_with_metrics(
        entities_df.select(_ENTITY_COLUMNS).distinct(), n="count(*)"
    )
    reserved_df = pending_df.selectExpr("value AS surrogate")
    n_pending = metrics["n"]
    assigned_dfs = []
    for first, last in _ATTEMPT_RANGES:
        attempts_df = pending_df.withColumn(
            "attempt", F.expr(f"explode(sequence({first}, {last}))")
        )
        candidates_df = attempts_df.withColumn(
            "surrogate", generate_candidate("kind", "value", "attempt")
        )
        deduplicated_df = top_n_per_group(
            candidates_df, ["surrogate"], ["attempt", *_ENTITY_COLUMNS]
        )
        assigned_df, metrics = materialise_with_metrics(
            anti_join(deduplicated_df, reserved_df, "surrogate")
            .groupBy(_ENTITY_COLUMNS)
            .agg(F.min_by("surrogate", "attempt").alias("surrogate")),
            n="count(*)",
        )
        assigned_dfs.append(assigned_df)
        n_pending -= metrics["n"]
        if not n_pending:
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_df.select("surrogate"))
        pending_df = materialise(
            pending_df.join(assigned_df, _ENTITY_COLUMNS, "left_anti")
        )
    raise ValueError(
        f"no free surrogate of the right format is left for {n_pending} entities"
    )


def _detect_mentions(texts: pa.StringArray) -> list[pa.Array]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    mentions = [
        find_mentions(text.as_py()) if is_match else []
        for text, is_match in zip(texts, prefilter_mask)
    ]
    return [
        pa.array(mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())])))
    ]


def _replace_mentions(batch: pa.RecordBatch) -> list[pa.Array]:
    texts, spans = [], []
    for row in batch.select(["text", "_mentions", "_surrogates"]).to_pylist():
        surrogates = {
            (entry["kind"], entry["value"]): entry["surrogate"]
            for entry in row["_surrogates"]
        }
        text = row["text"]
        parts = []
        row_spans = []
        cursor = 0
        shift = 0
        for start, end, kind, value in map(dict.values, row["_mentions"]):
            replacement = format_surrogate(
                text[start:end], kind, surrogates[kind, value]
            )
            parts += [text[cursor:start], replacement]
            row_spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        texts.append("".join([*parts, text[cursor:]]))
        spans.append(row_spans)
    return [
        pa.array(texts, pa.string()),
        pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
    ]
