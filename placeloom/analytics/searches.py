"""Reports on the log of search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.hours import is_open, minute_of_week
from placeloom.functions.text import match_form
from placeloom.operators.joins import measure_and_join, materialize_and_join
from placeloom.operators.opening_times import with_intervals
from placeloom.operators.requests import deduplicate_requests, parse_requests
from placeloom.operators.views import searchable_places
from placeloom.plans.batch_search import (
    distinct_searches,
    match_places,
    prepare_requests,
)
from placeloom.session import run_concurrently
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise


def count_open_at_request_time(request_log: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each request's matching places that were open, closed or had no hours when it was sent.

    Matches are pre-aggregated by search and schedule, so each schedule is evaluated once per
    search and distinct request minute.
    """
    prepared = prepare_requests(
        request_log.where("sent_at IS NOT NULL"), catalog, "sent_at"
    )
    requests = prepared.select(
        "request_id", "search_id", minute_of_week("sent_at").alias("minute")
    )
    matches = match_places(
        distinct_searches(prepared), ["search_id"], catalog, ["operation_hours"]
    )
    schedules = with_intervals(
        repartition_if_small(materialise(matches.groupBy(matches.columns).count()))
    )
    join_keys = ["search_id", "minute"]
    counts = (
        measure_and_join(schedules, requests.select(join_keys).distinct(), "search_id")
        .withColumn(
            "is_open",
            F.when(F.expr("size(intervals) > 0"), is_open("intervals", "minute")),
        )
        .groupBy(join_keys)
        .agg(
            F.expr("sum(IF(is_open, count, 0)) AS n_open"),
            F.expr("sum(IF(NOT is_open, count, 0)) AS n_closed"),
            F.expr("sum(IF(is_open IS NULL, count, 0)) AS n_unknown"),
        )
    )
    return materialize_and_join(requests, counts, join_keys).drop(*join_keys)


def compute_exposure(request_log: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute request counts, distinct callers and the last match time for each searchable place.

    Places matched by the same set of searches have identical metrics. Only one representative per
    set is joined to the callers, which avoids a row explosion for popular searches in dense areas.
    """
    prepared = prepare_requests(request_log, catalog, "caller_id", "received_at")
    places = searchable_places(catalog)
    searches = distinct_searches(prepared)
    matches = materialise(match_places(searches, ["search_id"], catalog, ["place_key"]))
    fingerprint_sql = "struct(bit_xor(xxhash64(search_id)), bit_xor(xxhash64(1, search_id))) AS found_by"
    fingerprints, single_match_flags = run_concurrently(
        request_log.sparkSession,
        lambda: materialise(matches.groupBy("place_key").agg(F.expr(fingerprint_sql))),
        lambda: materialise(
            matches.groupBy("search_id").agg(F.expr("count(*) = 1 AS is_sole"))
        ),
    )
    representatives = fingerprints.groupBy("found_by").agg(
        F.expr("min(place_key) AS place_key")
    )
    caller_stats = (
        prepared.groupBy("search_id", "caller_id")
        .agg(F.expr("count(*) AS n_asked"), F.expr("max(received_at) AS last_asked"))
        .join(single_match_flags, "search_id")
    )
    metrics = (
        measure_and_join(
            repartition_if_small(matches).join(representatives, "place_key"),
            caller_stats,
            "search_id",
        )
        .groupBy("found_by")
        .agg(
            F.expr("sum(n_asked) AS n_requests"),
            F.expr("sum(IF(is_sole, n_asked, 0)) AS n_sole"),
            F.expr("count(DISTINCT caller_id) AS n_callers"),
            F.expr("max(last_asked) AS last_found_at"),
        )
    )
    return (
        materialize_and_join(
            places.join(fingerprints, "place_key", "left"), metrics, "found_by", "left"
        )
        .select("id", "n_requests", "n_sole", "n_callers", "last_found_at")
        .fillna(0)
    )


def find_frequent_terms(request_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find city, category and name terms with a share of about `min_share` or more per criterion.

    A frequent-items sketch per criterion bounds the count error to a tenth of that share. A cutoff
    of 0.75 * `min_share` therefore misses no frequent term and includes none below half the share.
    """
    top_k_sql = (
        f"approx_top_k(term, {int(2 / min_share)}, {int(100 / min_share)}) AS frequent"
    )
    return (
        parse_requests(deduplicate_requests(request_log))
        .unpivot([], ["city", "category", "name"], "criterion", "term")
        .where("term IS NOT NULL")
        .withColumn("term", match_form("term"))
        .groupBy("criterion")
        .agg(F.expr("count(*) AS n_total"), F.expr(top_k_sql))
        .selectExpr("criterion", "inline(frequent) AS (term, n_estimate)", "n_total")
        .where(f"n_estimate >= {0.75 * min_share}D * n_total")
    )
