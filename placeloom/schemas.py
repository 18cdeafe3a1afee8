"""Explicit schemas for deliveries, catalog tables and search inputs. Schemas are never inferred."""

# The delivery format: 17 columns, matched by position.
DELIVERY_TYPES = {
    "id": "string",
    "parent_id": "string",
    "brand": "string",
    "brand_id": "string",
    "top_category": "string",
    "sub_category": "string",
    "category_tags": "string",
    "postal_code": "string",
    "location_name": "string",
    "latitude": "double",
    "longitude": "double",
    "country_code": "string",
    "city": "string",
    "region": "string",
    "operation_hours": "string",
    "geometry_type": "string",
    "polygon_wkt": "string",
}
DELIVERY_COLUMNS = list(DELIVERY_TYPES)
DELIVERY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in DELIVERY_TYPES.items())

# Maximum length in characters of each string column; the footprint (`polygon_wkt`) has no limit.
DELIVERY_MAX_LENGTHS = {
    "id": 20,
    "parent_id": 20,
    "brand": 150,
    "brand_id": 250,
    "top_category": 150,
    "sub_category": 150,
    "category_tags": 200,
    "postal_code": 8,
    "location_name": 250,
    "country_code": 4,
    "city": 50,
    "region": 4,
    "operation_hours": 500,
    "geometry_type": 10,
}

DELIVERY_REQUIRED_COLUMNS = [
    "id",
    "postal_code",
    "location_name",
    "latitude",
    "longitude",
    "country_code",
    "city",
    "region",
    "geometry_type",
]

CATALOG_SCHEMAS = {
    "places": (
        "place_key bigint, id string, parent_key bigint, brand_key bigint, category_key bigint, "
        "postal_code string, location_name string, latitude double, longitude double, "
        "city_key bigint, operation_hours string, geometry_type string, footprint string"
    ),
    "cities": "city_key bigint, name string, region string, country_code string",
    "categories": "category_key bigint, name string, parent_key bigint",
    "brands": "brand_key bigint, brand_id string, name string",
    "tag_names": "tag_key bigint, top_category_key bigint, name string",
    "place_tags": "place_key bigint, tag_key bigint",
    "search_settings": "setting_id bigint, name string, value string",
}

# Places are written with derived columns that enable Parquet predicate pushdown in searches: the
# normalized name and the footprint's bounding box. Both read as null from a table that lacks them.
PLACE_DERIVED_COLUMNS = ["name_form", "footprint_box"]
ENRICHED_PLACES_SCHEMA = (
    f"{CATALOG_SCHEMAS['places']}, name_form string, "
    "footprint_box struct<xmin: double, ymin: double, xmax: double, ymax: double>"
)

# The primary key column of each catalog table that has one.
CATALOG_PRIMARY_KEYS = {
    "places": "place_key",
    "cities": "city_key",
    "categories": "category_key",
    "brands": "brand_key",
    "tag_names": "tag_key",
}

# (table, foreign key column, referenced table). Foreign keys are not enforced, so any may dangle.
CATALOG_FOREIGN_KEYS = [
    ("places", "parent_key", "places"),
    ("places", "brand_key", "brands"),
    ("places", "category_key", "categories"),
    ("places", "city_key", "cities"),
    ("categories", "parent_key", "categories"),
    ("tag_names", "top_category_key", "categories"),
    ("place_tags", "place_key", "places"),
    ("place_tags", "tag_key", "tag_names"),
]

TABLE_SCHEMAS = {
    **CATALOG_SCHEMAS,
    "place_feed": f"{DELIVERY_SCHEMA}, batch_no int",
    "place_csv_lines": "file_id bigint, line_no bigint, batch_no int, line string",
    "search_requests": (
        "request_id bigint, caller_id bigint, sent_at timestamp, received_at timestamp, body string"
    ),
    "search_centres": "centre_id bigint, latitude double, longitude double, radius_m double",
    "search_areas": "area_id bigint, wkt string",
    "partner_listings": f"listing_key bigint, {DELIVERY_SCHEMA}",
    "listing_reviews": "listing_key bigint, place_key bigint",
}
