"""DuckDB SQL for the expected results of the refresh jobs and the catalog copy."""

from placeloom.jobs.shared_sql import (
    DENORMALIZED_PLACES_CTE,
    VALIDATED_FEED_CTE,
    WRAPPED_LONGITUDE,
    form,
)
from placeloom.schemas import CATALOG_SCHEMAS

_MERGED_VALUES = f"""
    {form("brand_id")} AS brand_id, {form("top_category")} AS top_category,
    CASE WHEN top_category IS NOT NULL THEN {form("sub_category")} END AS sub_category,
    {form("city")} AS city, operation_hours"""

UPGRADED_PLACEHOLDERS = f"""
WITH {VALIDATED_FEED_CTE}, {DENORMALIZED_PLACES_CTE},
versions AS (
    SELECT id_form, batch_no AS source_batch, location_name, postal_code, latitude,
           {WRAPPED_LONGITUDE} AS longitude, {_MERGED_VALUES}
    FROM accepted WHERE {form("location_name")} <> ''
    UNION ALL
    SELECT id_form, NULL, location_name, postal_code, latitude, longitude, {_MERGED_VALUES}
    FROM described)
SELECT p.place_key, p.id, v.* EXCLUDE (id_form)
FROM described p JOIN versions v ON v.id_form = p.id_form
WHERE {form("p.location_name")} = ''
QUALIFY row_number() OVER (PARTITION BY p.place_key ORDER BY source_batch NULLS LAST) = 1"""

REFRESHED_DIRECTORY = f"""
WITH {VALIDATED_FEED_CTE},
newest AS (
    SELECT * REPLACE ({WRAPPED_LONGITUDE} AS longitude) FROM accepted
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id_form))
SELECT coalesce(p.id, n.id) AS id,
       CASE WHEN p.id IS NULL THEN 'insert'
            WHEN p.location_name = n.location_name AND p.postal_code = n.postal_code
                AND p.operation_hours IS NOT DISTINCT FROM n.operation_hours
                AND abs(p.latitude - n.latitude) <= 1e-9 AND abs(p.longitude - n.longitude) <= 1e-9
            THEN 'same' ELSE 'update' END AS action,
       n.batch_no AS source_batch,
       n.location_name, n.postal_code, n.latitude, n.longitude, n.operation_hours
FROM newest n LEFT JOIN places p ON id_form = {form("p.id")}
UNION ALL
SELECT id, 'keep', NULL, location_name, postal_code, latitude, longitude, operation_hours
FROM places p ANTI JOIN newest ON id_form = {form("p.id")}"""

CATALOG_COLUMN_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct FROM {table}"
    for table, schema in CATALOG_SCHEMAS.items()
    for column, _ in map(str.split, schema.split(","))
)
