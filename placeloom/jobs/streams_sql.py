"""DuckDB reference queries for the final output of the session and feed quality streams."""

from placeloom.jobs.shared_sql import VALIDATED_FEED_CTE, form

SEARCH_SESSIONS = """
WITH timed AS (
    SELECT DISTINCT request_id, caller_id, coalesce(sent_at, received_at) AS moment
    FROM search_requests WHERE caller_id IS NOT NULL),
gaps AS (
    SELECT *, epoch_us(moment) - epoch_us(lag(moment) OVER in_order) > 30 * 60e6 AS after_gap
    FROM timed WINDOW in_order AS (PARTITION BY caller_id ORDER BY moment)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY caller_id ORDER BY moment) AS visit
    FROM gaps)
SELECT caller_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_requests
FROM numbered GROUP BY caller_id, visit"""

DELIVERY_QUALITY = f"""
WITH {VALIDATED_FEED_CTE}
SELECT batch_no, coalesce({form("country_code")}, '') AS country_code,
       count(*) AS n_rows, count(reasons) AS n_rejected,
       count(*) FILTER (reasons LIKE '%missing%') AS n_missing,
       count(*) FILTER (reasons LIKE '%too_long%') AS n_too_long,
       count(*) FILTER (reasons LIKE '%nameless_brand%') AS n_nameless_brand,
       count(*) FILTER (reasons LIKE '%bad_point%') AS n_bad_point,
       count(*) FILTER (reasons LIKE '%bad_footprint%') AS n_bad_footprint,
       20 * n_rejected > n_rows AS alarm
FROM checked GROUP BY 1, 2"""
