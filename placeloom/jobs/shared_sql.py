"""Common table expressions for the `*_sql` modules, which state the jobs' results in DuckDB SQL.

That SQL is a second, plain statement of each rule, for small data. The tests compare the two.
"""

from placeloom.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_REQUIRED_COLUMNS,
    DELIVERY_MAX_LENGTHS,
)


def form(text: str) -> str:
    """SQL for the match form of a text."""
    return f"lower(rtrim({text}, ' '))"


def _list_pattern(item: str, more: str = "*") -> str:
    return rf"\s*\({item}(,{item}){more}\)\s*"


_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?"
_POSITION_PATTERN = rf"\s*{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*"
_POLYGON_PATTERN = _list_pattern(_list_pattern(_POSITION_PATTERN, "{3,}"))
_FOOTPRINT_PATTERNS = [
    f"POLYGON{_POLYGON_PATTERN}",
    f"MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)}",
    f"MULTILINESTRING{_list_pattern(_list_pattern(_POSITION_PATTERN, '+'))}",
    "MULTIPOINT"
    + _list_pattern(rf"({_POSITION_PATTERN}|\s*\({_POSITION_PATTERN}\)\s*)"),
    r"(POLYGON|MULTIPOLYGON|MULTILINESTRING|MULTIPOINT)\s+EMPTY\s*",
]

# `checked`: the feed with `reasons` and `verdict`. `accepted`: its accepted rows, with `id_form`.
VALIDATED_FEED_CTE = rf"""
flagged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in DELIVERY_REQUIRED_COLUMNS)}
             THEN 'missing' END,
        CASE WHEN {" OR ".join(f"length({name}) > {n}" for name, n in DELIVERY_MAX_LENGTHS.items())}
             THEN 'too_long' END,
        CASE WHEN brand_id IS NOT NULL AND brand IS NULL THEN 'nameless_brand' END,
        CASE WHEN abs(latitude) > 90 OR NOT isfinite(longitude) THEN 'bad_point' END,
        CASE WHEN rtrim(polygon_wkt, ' ') <> '' AND (
                NOT regexp_full_match(upper(polygon_wkt), '\s*({"|".join(_FOOTPRINT_PATTERNS)})')
                OR polygon_wkt ILIKE '%POLYGON%' AND list_bool_or([
                    xy[1:2] <> xy[-2:] FOR xy IN [
                        TRY_CAST(regexp_extract_all(ring, '[^\s,]+') AS DOUBLE[])
                        FOR ring IN regexp_extract_all(polygon_wkt, '\(([^()]*)\)', 1)]]))
             THEN 'bad_footprint' END), '') AS reasons
    FROM place_feed),
checked AS (
    SELECT *,
        CASE WHEN reasons IS NOT NULL THEN 'rejected'
             WHEN row_number() OVER (PARTITION BY batch_no, {form("id")}, reasons
                 ORDER BY {", ".join(f"{name} NULLS FIRST" for name in DELIVERY_COLUMNS)}) = 1
             THEN 'accepted' ELSE 'duplicate' END AS verdict
    FROM flagged),
accepted AS (SELECT *, {form("id")} AS id_form FROM checked WHERE verdict = 'accepted')"""

# `described`: the places with their links spelled out, and with `id_form`.
DENORMALIZED_PLACES_CTE = f"""
paths AS (
    SELECT category_key, category_key AS top_key, name AS top_category, NULL AS sub_category
    FROM categories WHERE parent_key IS NULL
    UNION ALL
    SELECT c.category_key, p.category_key, p.name, c.name
    FROM categories c JOIN categories p ON c.parent_key = p.category_key),
described AS (
    SELECT p.*, {form("p.id")} AS id_form, parent.id AS parent_id, b.brand_id, b.name AS brand,
           top_key, top_category, sub_category, c.name AS city, c.region, c.country_code
    FROM places p
    LEFT JOIN places parent ON parent.place_key = p.parent_key
    LEFT JOIN brands b ON b.brand_key = p.brand_key
    LEFT JOIN paths ON paths.category_key = p.category_key
    LEFT JOIN cities c ON c.city_key = p.city_key)"""

WRAPPED_LONGITUDE = """
    CASE WHEN abs(longitude) <= 180 THEN longitude
         ELSE longitude - 360 * floor((longitude + 180) / 360) END"""
