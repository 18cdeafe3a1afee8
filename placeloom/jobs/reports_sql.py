"""DuckDB SQL for the expected results of the report jobs."""

from placeloom.jobs.shared_sql import (
    DENORMALIZED_PLACES_CTE,
    VALIDATED_FEED_CTE,
    WRAPPED_LONGITUDE,
    form,
)
from placeloom.schemas import (
    CATALOG_PRIMARY_KEYS,
    CATALOG_FOREIGN_KEYS,
    CATALOG_SCHEMAS,
    DELIVERY_TYPES,
    DELIVERY_MAX_LENGTHS,
)

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""
    SELECT batch_no, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(*) FILTER ({form(name)} = '') AS n_empty,
           count(DISTINCT {name}) AS n_distinct, count(DISTINCT {form(name)}) AS n_match_forms,
           max(length({name}))::INT AS max_length,
           count(*) FILTER (length({name}) > {DELIVERY_MAX_LENGTHS.get(name, "NULL")}) AS n_too_long
    FROM place_feed GROUP BY batch_no"""
    for name, dtype in DELIVERY_TYPES.items()
    if dtype == "string"
)

DRIFTED_VALUES = f"""
WITH {VALIDATED_FEED_CTE}, {DENORMALIZED_PLACES_CTE},
newest AS (SELECT * FROM accepted QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id_form)),
compared AS (
    SELECT d.id,
           unnest(['location_name', 'postal_code', 'operation_hours',
                   'brand_id', 'top_category', 'sub_category']) AS attribute,
           batch_no,
           unnest([d.location_name, d.postal_code, d.operation_hours,
                   d.brand_id, d.top_category, d.sub_category]) AS stored_value,
           unnest([n.location_name, n.postal_code, n.operation_hours, n.brand_id, n.top_category,
                   CASE WHEN n.top_category IS NOT NULL THEN n.sub_category END]) AS delivered_value
    FROM described d JOIN newest n USING (id_form))
SELECT * FROM compared WHERE {form("stored_value")} IS DISTINCT FROM {form("delivered_value")}"""

PLACE_VERSIONS = f"""
WITH {VALIDATED_FEED_CTE},
changes AS (
    SELECT *, [{form("v")} FOR v IN [location_name, brand_id, top_category, sub_category,
                                     parent_id, operation_hours]] AS state
    FROM accepted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_form ORDER BY batch_no))
SELECT id_form AS id, (row_number() OVER in_order)::INT AS version, batch_no AS from_batch,
       lead(batch_no) OVER in_order AS to_batch,
       location_name, brand_id, top_category, sub_category, parent_id, operation_hours
FROM changes WINDOW in_order AS (PARTITION BY id_form ORDER BY batch_no)"""

DANGLING_LINKS = "\nUNION ALL\n".join(f"""
    SELECT '{table}.{column}' AS link, {column} AS missing_key, count(*) AS n_rows,
           min({CATALOG_SCHEMAS[table].split()[0]}) AS first_row_key
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {CATALOG_PRIMARY_KEYS[ref_table]} FROM {ref_table})
    GROUP BY {column}""" for table, column, ref_table in CATALOG_FOREIGN_KEYS)

GEOGRAPHY_TOTALS = f"""
WITH located AS (
    SELECT places.*, {form("country_code")} AS a, {form("region")} AS b, {form("name")} AS c
    FROM places JOIN cities USING (city_key))
SELECT CASE WHEN a IS NULL THEN 'all' WHEN b IS NULL THEN 'country'
            WHEN c IS NULL THEN 'region' ELSE 'city' END AS level,
       coalesce(a, '') AS country_code, coalesce(b, '') AS region, coalesce(c, '') AS city,
       count(*) AS n_places,
       count(*) FILTER ({form("location_name")} = '') AS n_placeholders,
       count(*) FILTER (category_key IS NULL) AS n_uncategorised,
       count(*) FILTER ({form("operation_hours")} <> '') AS n_with_hours,
       count(*) FILTER (footprint NOT ILIKE '%EMPTY%') AS n_with_footprint,
       count(DISTINCT brand_key) AS n_brands
FROM located GROUP BY ROLLUP (a, b, c)"""

LEADING_BRANDS = f"""
WITH {DENORMALIZED_PLACES_CTE},
counted AS (
    SELECT {form("country_code")} AS country_code, {form("region")} AS region, top_category,
           brand_id, brand, count(*) AS n_places, count(DISTINCT city_key) AS n_cities
    FROM described WHERE city || brand || top_category IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT country_code, region, top_category,
       (row_number() OVER (market ORDER BY n_places DESC, brand_id))::INT AS brand_rank,
       brand_id, brand, n_places, n_cities, n_places / sum(n_places) OVER market AS share
FROM counted WINDOW market AS (PARTITION BY country_code, region, top_category)
QUALIFY brand_rank <= 3"""

RELATED_TAGS = f"""
WITH used AS (
    SELECT place_key, top_category_key, name, count(*) OVER (PARTITION BY tag_key) AS n,
           count(DISTINCT place_key) OVER (PARTITION BY top_category_key) AS n_tagged
    FROM (SELECT DISTINCT * FROM place_tags)
    JOIN tag_names USING (tag_key) JOIN places USING (place_key)
    WHERE {form("name")} <> '')
SELECT top_category_key, a.name AS tag_a, b.name AS tag_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b, count(*) * a.n_tagged / (a.n * b.n) AS lift
FROM used a JOIN used b USING (place_key, top_category_key)
WHERE a.name < b.name GROUP BY top_category_key, a.name, b.name, a.n, b.n, a.n_tagged"""

TILE_COUNTS = f"""
WITH projected AS (
    SELECT brand_key, unnest([4, 8, 12, 16]) AS zoom, ({WRAPPED_LONGITUDE} + 180) / 360 AS x,
           (1 - asinh(tan(radians(latitude))) / pi()) / 2 AS y
    FROM places)
SELECT zoom, least(greatest(floor(x * 2 ^ zoom), 0), 2 ^ zoom - 1)::INT AS tile_x,
       least(greatest(floor(y * 2 ^ zoom), 0), 2 ^ zoom - 1)::INT AS tile_y,
       count(*) AS n_places, count(brand_key) AS n_branded, count(DISTINCT brand_key) AS n_brands
FROM projected GROUP BY ALL"""
