"""DuckDB reference queries for the text filter jobs."""

from placeloom.jobs.shared_sql import DENORMALIZED_PLACES_CTE, form

PLACES_BY_CITY = f"""
SELECT filter_name, id, country_code, region, name AS city
FROM places JOIN cities USING (city_key)
JOIN (VALUES ('country', 'xa', NULL, NULL), ('region', NULL, 'mv', NULL),
             ('city', NULL, NULL, 'orsavelle'), ('all_three', 'xa', 'mv', 'orsavelle'))
    AS asked (filter_name, in_country, in_region, in_city)
    ON coalesce({form("country_code")} = in_country, true)
    AND coalesce({form("region")} = in_region, true) AND coalesce({form("name")} = in_city, true)"""

PLACES_BY_NAME = f"""
SELECT id, location_name, postal_code, latitude, longitude
FROM places WHERE {form("location_name")} = 'tolvique coffee'"""

CATEGORY_EXPANSIONS = f"""
WITH {DENORMALIZED_PLACES_CTE},
questions AS (SELECT {form("name")} AS asked FROM categories UNION SELECT '')
SELECT asked, category_key, top_category AS category, sub_category,
       (SELECT count(*) FROM places p WHERE p.category_key = paths.category_key) AS n_places
FROM questions JOIN paths ON asked IN ('', {form("top_category")})"""
