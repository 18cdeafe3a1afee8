"""DuckDB SQL for the expected results of the individual import steps."""

from placeloom.jobs.shared_sql import (
    DENORMALIZED_PLACES_CTE,
    VALIDATED_FEED_CTE,
    WRAPPED_LONGITUDE,
    form,
)

_HAS_FOOTPRINT = (
    "coalesce(rtrim(polygon_wkt, ' ') <> '' AND polygon_wkt NOT ILIKE '%EMPTY%', false)"
)

_TAGS_CTE = f"""
tokens AS (
    SELECT batch_no, id, {form("top_category")} AS root,
           unnest(string_split(category_tags, ',')) AS token
    FROM place_feed WHERE top_category IS NOT NULL),
stored_tags AS (
    SELECT tag_key, {form("c.name")} AS root, {form("t.name")} AS tag
    FROM tag_names t JOIN categories c ON c.category_key = t.top_category_key
    WHERE c.parent_key IS NULL)"""

ROW_VERDICTS = f"WITH {VALIDATED_FEED_CTE} SELECT batch_no, id, location_name, verdict, reasons FROM checked"

DUPLICATE_KEYS = f"""
WITH delivered AS (
    SELECT batch_no, 'place' AS entity, {form("id")} AS natural_key,
           {form("location_name")} AS name, {form("postal_code")} AS code, latitude, longitude
    FROM place_feed WHERE id IS NOT NULL
    UNION ALL
    SELECT batch_no, 'brand', {form("brand_id")}, {form("brand")}, NULL, NULL, NULL
    FROM place_feed WHERE brand_id IS NOT NULL),
kept AS (
    SELECT 'place' AS entity, {form("id")} AS natural_key,
           {form("location_name")}, {form("postal_code")}, latitude, longitude
    FROM places
    UNION ALL
    SELECT 'brand', {form("brand_id")}, {form("name")}, NULL, NULL, NULL FROM brands),
gathered AS (
    SELECT *, false AS is_kept FROM delivered
    UNION ALL
    SELECT batch_no, kept.*, true
    FROM kept JOIN (SELECT DISTINCT batch_no, entity, natural_key FROM delivered)
    USING (entity, natural_key))
SELECT batch_no, entity, natural_key, count(*) AS n_rows,
       count(DISTINCT row(name, code, latitude, longitude)) AS n_variants,
       bool_or(is_kept) AS is_stored
FROM gathered GROUP BY ALL HAVING count(*) > 1"""

NEW_BRANDS = f"""
SELECT brand_id, brand AS name, batch_no AS first_batch
FROM place_feed f ANTI JOIN brands b ON {form("f.brand_id")} = {form("b.brand_id")}
WHERE brand_id IS NOT NULL AND brand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {form("brand_id")}
                           ORDER BY batch_no, brand_id, brand) = 1"""

NEW_CITIES = f"""
SELECT city AS name, region, country_code, batch_no AS first_batch
FROM place_feed f ANTI JOIN cities c
    ON {form("f.city")} = {form("c.name")} AND {form("f.region")} = {form("c.region")}
    AND {form("f.country_code")} = {form("c.country_code")}
WHERE city || region || country_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {form("city")}, {form("region")}, {form("country_code")}
                           ORDER BY batch_no, city, region, country_code) = 1"""

NEW_CATEGORIES = f"""
WITH named AS (
    SELECT 1 AS level, {form("top_category")} AS root, top_category AS name, batch_no
    FROM place_feed
    UNION ALL
    SELECT 2, {form("top_category")}, sub_category, batch_no FROM place_feed),
kept AS (
    SELECT 1 + (c.parent_key IS NOT NULL)::INT AS level, {form("r.name")} AS root, c.name
    FROM categories c JOIN categories r ON r.category_key = coalesce(c.parent_key, c.category_key)
    WHERE r.parent_key IS NULL)
SELECT level, root, name, batch_no AS first_batch
FROM named n ANTI JOIN kept k
    ON n.level = k.level AND n.root = k.root AND {form("n.name")} = {form("k.name")}
WHERE root || name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY level, root, {form("name")} ORDER BY batch_no, name) = 1"""

NEW_TAGS = f"""
WITH {_TAGS_CTE}
SELECT root AS top_category, token AS name, batch_no AS first_batch
FROM tokens t ANTI JOIN stored_tags s ON s.root = t.root AND s.tag = {form("token")}
QUALIFY row_number() OVER (PARTITION BY root, {form("token")} ORDER BY batch_no, token) = 1"""

RESOLVED_KEYS = f"""
SELECT batch_no, id, b.brand_key, c.city_key, r.category_key AS top_category_key,
       CASE WHEN sub_category IS NULL THEN r.category_key ELSE s.category_key END AS category_key
FROM place_feed f
LEFT JOIN brands b ON {form("b.brand_id")} = {form("f.brand_id")}
LEFT JOIN cities c
    ON {form("f.city")} = {form("c.name")} AND {form("f.region")} = {form("c.region")}
    AND {form("f.country_code")} = {form("c.country_code")}
LEFT JOIN categories r ON r.parent_key IS NULL AND {form("r.name")} = {form("top_category")}
LEFT JOIN categories s
    ON s.parent_key = r.category_key AND {form("s.name")} = {form("sub_category")}"""

NEW_PLACE_TAGS = f"""
WITH {_TAGS_CTE},
delivered AS (
    SELECT {form("id")} AS id, root, {form("token")} AS tag, min(batch_no) AS first_batch
    FROM tokens WHERE id IS NOT NULL GROUP BY 1, 2, 3),
kept AS (
    SELECT {form("id")} AS id, root, tag
    FROM place_tags JOIN places USING (place_key) JOIN stored_tags USING (tag_key))
SELECT id, root AS top_category, tag, first_batch
FROM delivered ANTI JOIN kept USING (id, root, tag)"""

IGNORED_VALUES = f"""
WITH {VALIDATED_FEED_CTE},
spellings AS (
    SELECT NULL AS batch_no, brand_id, name FROM brands
    UNION ALL
    SELECT batch_no, brand_id, brand FROM accepted),
kept AS (
    SELECT {form("brand_id")} AS brand_form,
           first(name ORDER BY batch_no NULLS FIRST, brand_id, name) AS name
    FROM spellings GROUP BY 1)
SELECT batch_no, 'renamed_brand' AS notice, brand_id AS subject, brand AS detail, count(*) AS n_rows
FROM accepted JOIN kept ON brand_form = {form("brand_id")}
WHERE {form("brand")} <> {form("name")} GROUP BY ALL
UNION ALL
SELECT batch_no, 'skipped_tags', id, category_tags, 1
FROM accepted WHERE top_category IS NULL AND category_tags IS NOT NULL"""

NEW_PLACES = f"""
WITH {VALIDATED_FEED_CTE}
SELECT id, batch_no, postal_code, location_name, latitude, {WRAPPED_LONGITUDE} AS longitude,
       operation_hours, geometry_type, {_HAS_FOOTPRINT} AS has_footprint
FROM accepted ANTI JOIN places p ON id_form = {form("p.id")}
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY id_form)"""

ORPHAN_PARENTS = f"""
WITH named AS (
    SELECT {form("parent_id")} AS parent_id, min(batch_no) AS first_batch,
           count(DISTINCT {form("id")}) AS n_children
    FROM place_feed WHERE id || parent_id IS NOT NULL GROUP BY 1),
arrived AS (
    SELECT {form("id")} AS parent_id, min(batch_no) AS arrived_batch FROM place_feed GROUP BY 1)
SELECT * FROM named LEFT JOIN arrived USING (parent_id)
WHERE coalesce(arrived_batch > first_batch, true)
  AND parent_id NOT IN (SELECT {form("id")} FROM places)"""

PLACEHOLDERS = f"""
WITH {VALIDATED_FEED_CTE},
models AS (
    SELECT *, {form("parent_id")} AS parent_form FROM accepted WHERE parent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_form ORDER BY batch_no, id) = 1)
SELECT parent_id AS id, batch_no, m.id AS child_id, latitude, {WRAPPED_LONGITUDE} AS longitude,
       {form("country_code")} AS country_code, {form("region")} AS region, {form("city")} AS city,
       geometry_type, {_HAS_FOOTPRINT} AS has_footprint,
       '' AS location_name, '' AS postal_code, '' AS operation_hours
FROM models m
ANTI JOIN places p ON parent_form = {form("p.id")}
ANTI JOIN accepted own ON parent_form = own.id_form AND own.batch_no <= m.batch_no"""

MERGED_LINKS = f"""
WITH {VALIDATED_FEED_CTE}, {DENORMALIZED_PLACES_CTE},
links AS (
    SELECT id_form, {form("parent_id")} AS parent, batch_no FROM accepted
    UNION ALL
    SELECT id_form, {form("parent_id")}, NULL FROM described)
SELECT id_form AS id, last(parent ORDER BY batch_no NULLS FIRST) AS parent_id,
       min(parent) FILTER (batch_no IS NULL) AS stored_parent_id, max(batch_no) AS source_batch,
       parent_id IS DISTINCT FROM stored_parent_id AS changed
FROM links WHERE parent IS NOT NULL GROUP BY id_form"""
