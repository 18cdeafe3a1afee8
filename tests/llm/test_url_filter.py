"""Test URL parsing and rule matching against plain Python, and the trained URL classifier."""

import re

import pytest
from pyspark.sql import functions as F

from placeloom.llm import queries
from placeloom.llm.segmentation import segment
from placeloom.llm.url_filter import (
    UNWANTED_WORDS,
    filter_pages,
    classify_urls,
    train,
    tokenize_urls,
)
from tests.support import assert_same_rows, make_df, to_records

WORDS = (
    "best casino bonus lucky spin garden tools book shop essex es sex news win".split()
)


@pytest.fixture
def counts(spark):
    return make_df(spark, "word string, count bigint", [(word, 1000) for word in WORDS])


def expected_rule_match(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    domains = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
    matching_rules = [
        r
        for r in queries.URL_RULES
        if any((domain + path).startswith(r) for domain in domains)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_url_parts_rules_and_verdicts_match_reference(spark, corpus):
    expected = []
    for page in corpus.rows("pages"):
        host, path, rule = expected_rule_match(page.url)
        is_unwanted = set(re.split("[.-]", host)) & set(UNWANTED_WORDS)
        verdict = queries.URL_RULES.get(rule, "block" if is_unwanted else "allow")
        expected.append((page.page_id, host, path, rule, verdict))
    assert_same_rows(
        queries.url_filter(spark, corpus.folder).toArrow().select(range(5)), expected
    )


def test_segments_names_into_most_likely_words(spark, counts, without_broadcasts):
    expected = {
        "bestcasinobonus": ["best", "casino", "bonus"],
        "essexnews": ["essex", "news"],
        "qzxvgardentools": ["qzxv", "garden", "tools"],
        "luckypoker": ["lucky", "poker"],
        "qzxv": ["qzxv"],
    }
    names_df = make_df(
        spark, "name string", [(name,) for name in [*expected, "qzxv", "", None]]
    )
    segmented = to_records(segment(names_df, counts, known_words=["poker"]))
    assert sorted((row.name, row.words) for row in segmented) == sorted(
        expected.items()
    )


def test_classifier_generalises_to_unseen_hosts(spark, counts):
    # The hosts are fictional.
    blocked = ["bestcasino", "casinobonus", "luckyspin", "spinbonus"] * 3
    allowed = ["gardentools", "bookshop", "essexnews", "bestbook"] * 30
    unseen = {
        "luckybonuswin": "block",
        "gardenshop": "allow",
        "qzxv": "allow",
        "winqq": "allow",
    }
    labels = [1] * len(blocked) + [0] * len(allowed) + [None] * len(unseen)
    rows = [
        (0, f"http://{n}.test/", label)
        for n, label in zip([*blocked, *allowed, *unseen], labels)
    ]
    pages_df = make_df(spark, "page_id bigint, url string, bad int", rows)
    urls_df = tokenize_urls(pages_df, counts, carry=["bad"])
    classified_df = classify_urls(
        urls_df.where("bad IS NULL"), train(urls_df, F.col("bad") == 1), rules={}
    )
    assert {
        row.host.removesuffix(".test"): row.verdict for row in to_records(classified_df)
    } == unseen


def test_decodes_percent_escapes_before_tokenizing(spark, counts):
    rows = [(1, "http://win.test/%63asino%2Fbonus"), (2, "http://win.test/best%win")]
    pages_df = make_df(spark, "page_id bigint, url string, path int", rows)
    urls = to_records(tokenize_urls(pages_df, counts, carry=["page_id", "path"]))
    assert {row.path: row.path_words for row in urls} == {
        "/%63asino%2Fbonus": ["casino", "bonus"],
        "/best%win": ["best", "win"],
    }


def test_handles_duplicate_rows_null_ids_tied_rules_and_column_name_collisions(spark):
    rows = [
        (1, "http://a.b.test/cd"),
        (1, "http://a.b.test/cd"),
        (None, "http://c.test/"),
    ]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string, host int, verdict int", rows
    )
    classified_df = filter_pages(pages_df, {"b.test/cd": "block", "a.b.test/": "allow"})
    assert_same_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [(1, "b.test/cd", "block"), (1, "b.test/cd", "block"), (None, None, "allow")],
    )
