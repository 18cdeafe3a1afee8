"""Default search centre and radius, stored in the settings table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from placeloom.functions.text import decimal_number, match_form


@dataclass(frozen=True)
class SearchDefaults:
    latitude: float
    longitude: float
    radius: float


# Initial values for a new catalog, and the fallback for a missing or non-numeric setting.
FACTORY_DEFAULTS = SearchDefaults(
    latitude=33.48838968274543, longitude=-112.07406594551456, radius=200
)

# Accepted names for each setting. Existing catalogs misspell longitude, so new ones do the same.
SETTING_NAMES = {
    "latitude": ["DefaultLatitude"],
    "longitude": ["DefaultLongiutude", "DefaultLongitude"],
    "radius": ["DefaultRadius"],
}


def _get_latest_values(settings_df: DataFrame) -> DataFrame:
    """Return one row with the latest raw value of each default and the maximum setting id."""
    latest_value_exprs = [
        f"max_by(value, setting_id) FILTER (WHERE array_contains("
        f"array({', '.join(repr(name.lower()) for name in names)}), name_form)) AS {field}"
        for field, names in SETTING_NAMES.items()
    ]
    normalized_df = settings_df.withColumn("name_form", match_form("name"))
    return normalized_df.selectExpr(
        *latest_value_exprs, "coalesce(max(setting_id), 0) AS last_id"
    )


def get_search_defaults(settings_df: DataFrame) -> SearchDefaults:
    """Read the search defaults from the settings table, falling back to `FACTORY_DEFAULTS`."""
    values = (
        _get_latest_values(settings_df)
        .select(*map(decimal_number, SETTING_NAMES))
        .first()
    )
    overrides = {
        field: value for field, value in zip(SETTING_NAMES, values) if value is not None
    }
    return replace(FACTORY_DEFAULTS, **overrides)


def build_missing_settings(settings_df: DataFrame) -> DataFrame | None:
    """Return rows for the defaults missing from the settings table, or `None` if it has them all."""
    latest_row = _get_latest_values(settings_df).first()
    missing_fields = [field for field in SETTING_NAMES if latest_row[field] is None]
    if not missing_fields:
        return None
    values_sql = ", ".join(
        f"({setting_id}L, '{SETTING_NAMES[field][0]}', '{getattr(FACTORY_DEFAULTS, field)}')"
        for setting_id, field in enumerate(missing_fields, start=latest_row.last_id + 1)
    )
    return settings_df.sparkSession.sql(f"VALUES {values_sql}").toDF(
        *settings_df.columns
    )
