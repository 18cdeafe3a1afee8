"""DuckDB SQL for the expected rows of the CSV export and the spatial layout."""

from placeloom.jobs.shared_sql import DENORMALIZED_PLACES_CTE, WRAPPED_LONGITUDE, form
from placeloom.schemas import DELIVERY_TYPES

_READ_BACK_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in DELIVERY_TYPES.items()
)

CATALOG_AS_DELIVERY = f"""
WITH {DENORMALIZED_PLACES_CTE},
flattened AS (
    SELECT *, CASE WHEN footprint NOT ILIKE '%EMPTY%' THEN footprint END AS polygon_wkt,
           (SELECT string_agg(DISTINCT name, ',' ORDER BY name)
            FROM place_tags t JOIN tag_names USING (tag_key)
            WHERE t.place_key = d.place_key AND top_category_key = d.top_key) AS category_tags
    FROM described d WHERE {form("location_name")} <> '')
SELECT {_READ_BACK_COLUMNS} FROM flattened"""

GRID_CELLS = f"""
SELECT id, latitude, longitude,
       floor({WRAPPED_LONGITUDE} * 100)::INT AS cell_x, floor(latitude * 100)::INT AS cell_y
FROM places"""
