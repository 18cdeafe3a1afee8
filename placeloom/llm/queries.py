"""Jobs with the signature `job(spark, data_dir)`, each running one operator on a full table.

Large outputs, such as texts and token ids, are reported as digests so that runs are easy to
compare. Call the operators directly to get the full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm import impact_search
from placeloom.llm.bpe_stream import Vocabulary
from placeloom.llm.importance_resampling import resample_by_labels
from placeloom.llm.packing import chunk_documents, pack_chunks
from placeloom.llm.pii_surrogates import replace_entities
from placeloom.llm.quality_rules import apply_rules, calibrate
from placeloom.llm.secret_scan import BASE_RULES, REPORT_RULES, find_secrets
from placeloom.llm.simhash import group_near_duplicates
from placeloom.llm.substring_dedup import remove_repeated_spans
from placeloom.llm.tables import read_corpus_table
from placeloom.llm.tokenization import round_trip
from placeloom.llm.url_filter import filter_pages

# This key is public, so anyone can use it to test guesses. Pass a secret key for published data.
DEMO_KEY = b"placeloom demonstration"

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

END_OF_DOCUMENT_ID = 1


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: bytes = DEMO_KEY
) -> DataFrame:
    """Replace the PII in each document with realistic surrogate values."""
    replaced = replace_entities(read_corpus_table(spark, data_dir, "documents"), key)
    return replaced.select(
        "doc_id",
        "text",
        F.size("spans").cast("bigint").alias("n_replaced"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter decision, using per-language cutoffs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    calibration = calibrate(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_rules(docs, calibration).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "risk_bound",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming radius 2)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), REPORT_RULES
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


# Equivalent DuckDB query that compares all windows by brute force.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT doc_id, position, word,
        size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, position) > 1 AS again
    FROM windows),
covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allow or block by rule, falling back to the words in the URL."""
    return filter_pages(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(host_words, ' ') AS host_words",
        "log_odds",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(docs, Vocabulary.load(folder=tokenizer_dir)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good and flag whether it is sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return resample_by_labels(docs, read_corpus_table(spark, data_dir, "labels"))


def tiered_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document chunk in sequences of 512, 1024 and 2048 tokens."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack `docs`, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        docs, Vocabulary.load(folder=tokenizer_dir), END_OF_DOCUMENT_ID
    )
    select_exprs = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    return pack_chunks(chunks.selectExpr(*select_exprs))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of each embedding whose id is a multiple of 100."""
    vectors = impact_search.quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = impact_search.build_index(vectors)
    return impact_search.search_top_k(index, vectors.where("vec_id % 100 = 0"), k=10)


# Equivalent DuckDB query that scores all candidates by brute force.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
