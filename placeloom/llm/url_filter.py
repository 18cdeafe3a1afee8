"""Allow or block URLs by rule, falling back to naive Bayes over the words in the URL."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.segmentation import extract_letter_runs, segment, word_counts
from placeloom.operators.joins import join_table, materialize_and_join
from placeloom.sources.workspace import materialise, materialise_with_metrics

# Keywords that flag a host as gambling, adult, pharma spam, advertising or otherwise abusive.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "gambling",
    "jackpot",
    "lottery",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "cialis",
    "ads",
    "adserver",
    "popunder",
    "clickbait",
    "spam",
    "phishing",
    "malware",
    "warez",
    "keygen",
)

# Pseudocount per token, split between the classes in proportion to their size. An equal split
# would bias every rare token towards the minority class.
_SMOOTHING = 2.0

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
_TOKEN_COLUMNS = ["part", "word"]
_URL_WORD_COLUMNS = {"row_key", "page_id", "host", "path", "host_words", "path_words"}


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model: the `prior` log odds of blocking and a table of per-token `weights`."""

    prior: float
    weights: DataFrame


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Strip markup from each page's `html`. The `text` is approximate, but fine for word counts."""
    return pages.select(F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"))


def tokenize_urls(
    pages: DataFrame,
    counts: DataFrame,
    known_words: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Materialize `page_id`, `host`, `path`, `host_words` and `path_words` for every row.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased, and the
    path continues up to `?` or `#`. Both are empty if `url` is null or has no `://`. Each is
    percent-decoded, unless it has a malformed escape, and its letter runs are split into words by
    `segmentation.segment`. `row_key` is a surrogate key that distinguishes duplicate rows. These
    output columns replace any `carry` columns with the same name.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, _URL_PATTERN, 1)
    urls = materialise(
        pages.select(
            F.monotonically_increasing_id().alias("row_key"),
            "page_id",
            F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            *(
                column
                for column in dict.fromkeys(carry)
                if column.lower() not in _URL_WORD_COLUMNS
            ),
        )
    )
    decoded = F.coalesce(F.try_url_decode("text"), "text")
    letter_runs = urls.unpivot("row_key", ["host", "path"], "part", "text").select(
        "row_key",
        "part",
        F.posexplode(extract_letter_runs(decoded)).alias("position", "name"),
    )
    collect_sql = (
        "sort_array(collect_list(struct(position, words)) FILTER (WHERE part = '{0}'))"
    )
    words = (
        materialize_and_join(
            letter_runs, segment(letter_runs, counts, known_words), "name"
        )
        .groupBy("row_key")
        .agg(
            *(
                F.expr(f"flatten({collect_sql.format(p)}.words) {p}_words")
                for p in ("host", "path")
            )
        )
    )
    null_to_empty = {
        column: F.coalesce(column, F.array()) for column in ("host_words", "path_words")
    }
    return materialise(urls.join(words, "row_key", "left").withColumns(null_to_empty))


def train(urls: DataFrame, is_unwanted: Column) -> UrlModel:
    """Fit multinomial naive Bayes to the `tokenize_urls` rows where `is_unwanted` is not null.

    The same word counts as a different token in the host and in the path.
    """
    labelled = urls.withColumn("label", is_unwanted).where("label IS NOT NULL")
    class_count_exprs = [
        F.expr("count_if(label) AS n_block"),
        F.expr("count_if(NOT label) AS n_allow"),
    ]
    url_counts = labelled.agg(*class_count_exprs).first()
    token_counts, totals = materialise_with_metrics(
        _explode_tokens(labelled, "label")
        .groupBy(_TOKEN_COLUMNS)
        .agg(*class_count_exprs),
        block="coalesce(sum(n_block), 0L)",
        allow="coalesce(sum(n_allow), 0L)",
    )
    smoothing_term = _SMOOTHING / max(totals["block"] + totals["allow"], 1)
    p_block, p_allow = (
        F.col(f"n_{c}") / max(totals[c], 1) + smoothing_term for c in ("block", "allow")
    )
    weights = token_counts.select(
        *_TOKEN_COLUMNS, F.log(p_block / p_allow).alias("weight")
    )
    return UrlModel(
        math.log((url_counts.n_block + 1) / (url_counts.n_allow + 1)), weights
    )


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Add `log_odds` of blocking, any matching `rule` and a `verdict` to `tokenize_urls` output.

    `rules` maps `host/path` to "allow" or "block". A rule matches its host and all subdomains by
    path prefix. The longest match wins, with ties going to the first rule. If no rule matches, a
    URL is blocked when its log odds are above 0. Out-of-vocabulary words are ignored.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule is 'host/path', and its verdict is 'allow' or 'block'")
    # Sum as decimals so that the result does not depend on row order.
    scores = (
        join_table(_explode_tokens(urls, "row_key"), model.weights, _TOKEN_COLUMNS)
        .groupBy("row_key")
        .agg(F.expr("double(sum(CAST(weight AS decimal(18, 12)))) AS log_odds"))
    )
    rules_by_priority = sorted(rules, key=len, reverse=True)
    rule_matches = [F.when(_matches_rule(rule), rule) for rule in rules_by_priority]
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(F.isnull("rule"), F.col("log_odds") > 0).otherwise(
        F.col("rule").isin(block_rules)
    )
    return (
        urls.join(scores, "row_key", "left")
        .withColumn("log_odds", F.coalesce("log_odds", F.lit(0.0)) + model.prior)
        .withColumn("rule", F.coalesce(*rule_matches, F.lit(None).cast("string")))
        .withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
        .drop("row_key")
    )


def filter_pages(
    pages: DataFrame,
    rules: Mapping[str, str],
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Run `classify_urls` on an unlabelled crawl, fitting the segmenter and classifier on it.

    Word counts come from the `html` of all pages. For training, a URL is labelled unwanted if its
    host contains one of `unwanted_words`, and the classifier learns which other words co-occur with
    them. Duplicate rows and null ids are classified like any other row. A URL with an empty host
    and path is scored by the prior alone.
    """
    urls = tokenize_urls(pages, word_counts(extract_page_texts(pages)), unwanted_words)
    is_unwanted = F.exists("host_words", lambda word: word.isin(list(unwanted_words)))
    return classify_urls(urls, train(urls, is_unwanted), rules)


def _explode_tokens(urls: DataFrame, column: str) -> DataFrame:
    parts = urls.unpivot(column, ["host_words", "path_words"], "part", "words")
    return parts.select(column, "part", F.explode("words").alias("word"))


def _matches_rule(rule: str) -> Column:
    host, _, path = rule.partition("/")
    matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return matches_host & F.col("path").startswith(f"/{path}")
