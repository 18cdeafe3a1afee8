"""Tests comparing opening hours, search log reports and approximate counts with exact results."""

from collections import Counter

import pytest

from placeloom.analytics.deliveries import estimate_distinct_counts
from placeloom.jobs import reports
from tests.naive import search
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import form, normalise_all, parse_weekly_intervals
from tests.support import assert_same_rows, group_by, to_records, settings


def test_opening_hours(spark, data):
    expected = [
        (p.id, *interval)
        for p in data.places
        for interval in parse_weekly_intervals(p.operation_hours)
    ]
    assert_same_rows(reports.opening_hours(spark, data.folder), expected)


def test_open_now_search_uses_utc_regardless_of_session_time_zone(spark, data):
    def is_open(place, timestamp) -> bool | None:
        day = timestamp.isoweekday()
        minute = timestamp.hour * 60 + timestamp.minute
        interval_matches = [
            opens <= minute + 1440 * ((day - weekday) % 7) < closes
            for weekday, opens, closes in parse_weekly_intervals(place.operation_hours)
        ]
        return any(interval_matches) if interval_matches else None

    expected = []
    for request in (r for r in search.answers(data) if r.sent_at and r.found):
        state_counts = Counter(
            is_open(place, request.sent_at) for place in request.found
        )
        expected.append(
            (
                request.request_id,
                state_counts[True],
                state_counts[False],
                state_counts[None],
            )
        )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(reports.open_now_search(spark, data.folder), expected)


def test_place_exposure(spark, data):
    hits_by_place = group_by(
        ((p.id, r) for r in search.answers(data) for p in r.found), lambda hit: hit[0]
    )
    expected = []
    for place in search.get_searchable_places(NaiveCatalog(data)):
        requests = [request for _, request in hits_by_place[place.id]]
        n_single_result = sum(len(request.found) == 1 for request in requests)
        callers = {request.caller_id for request in requests} - {None}
        last_received_at = max(
            (request.received_at for request in requests), default=None
        )
        expected.append(
            (place.id, len(requests), n_single_result, len(callers), last_received_at)
        )
    assert_same_rows(reports.place_exposure(spark, data.folder), expected)


def test_top_search_terms_include_frequent_and_exclude_rare_terms(spark, data):
    rows_by_criterion = group_by(
        to_records(reports.approx_top_search_terms(spark, data.folder)),
        lambda row: row.criterion,
    )
    for criterion in ("city", "category", "name"):
        exact_counts = Counter(
            form(getattr(search.parse_request(r.body), criterion))
            for r in search.answers(data)
        )
        del exact_counts[None]
        total = exact_counts.total()
        assert {term for term, n in exact_counts.items() if n >= total / 100} <= {
            row.term for row in rows_by_criterion[criterion]
        }
        for row in rows_by_criterion[criterion]:
            assert row.n_total == total
            assert (
                abs(row.n_estimate - exact_counts[row.term])
                <= total / 200
                <= exact_counts[row.term]
            )


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data):
    def count_distinct(rows) -> list[int]:
        ids = {form(row.id) for row in rows} - {None}
        cities = {normalise_all(row.city, row.region, row.country_code) for row in rows}
        return [len(ids), sum(None not in city for city in cities)]

    batches = group_by(data.place_feed, lambda row: row.batch_no)
    estimates = to_records(reports.approx_feed_distincts(spark, data.folder))
    assert {row.batch_no: row.n_rows for row in estimates} == {
        batch_no: len(rows) for batch_no, rows in batches.items()
    }
    for row in estimates:
        exact_counts = count_distinct(batches[row.batch_no]) + count_distinct(
            [r for r in data.place_feed if r.batch_no <= row.batch_no]
        )
        assert list(vars(row).values())[2:] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_high_cardinality_estimates_ignore_duplicates_formatting_and_partitioning(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "int(id % 2) AS batch_no",
        "concat('p', id) AS id",
        "string(id % 40001) AS city",
        "'r' AS region",
        "'c' AS country_code",
    )
    reformatted_df = df.selectExpr(
        "batch_no", "concat(upper(id), ' ')", "city", "'R '", "country_code"
    )
    estimates = estimate_distinct_counts(df)
    expected = estimates.withColumn("n_rows", estimates.n_rows * 2)
    assert_same_rows(
        estimate_distinct_counts(df.union(reformatted_df).repartition(3)), expected
    )
    assert max(row.ids_so_far for row in to_records(estimates)) == pytest.approx(
        300_000, rel=0.05
    )
