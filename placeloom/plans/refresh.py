"""Update stored places from later deliveries, which the import itself never does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.geodesy import wrap_longitude
from placeloom.functions.text import is_blank, is_not_blank, normalized_columns
from placeloom.operators.arrivals import storage_conversions, with_id_form
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.validation import get_accepted_rows, get_latest_rows
from placeloom.operators.views import denormalize_places
from placeloom.plans.importing import stage_needed_dimensions
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.table_store import TableStore
from placeloom.sources.workspace import materialise

_DIRECTORY_TEXT_COLUMNS = ["location_name", "postal_code", "operation_hours"]
_DIRECTORY_NUMERIC_COLUMNS = ["latitude", "longitude"]
_TOLERANCE_DEGREES = 1e-9


def upgrade_placeholders(deliveries: DataFrame, store: CatalogStore) -> DataFrame:
    """Backfill each placeholder from its earliest accepted record with a name, in one commit.

    The key, id and parent link are preserved, so child links stay valid. Returns the current state
    of each original placeholder, with the `source_batch` that filled it, if any.
    """
    catalog = store.catalog()
    placeholders = with_id_form(catalog.places.where(is_blank("location_name")))
    named_df = get_accepted_rows(deliveries).where(is_not_blank("location_name"))
    records = materialise(
        top_n_per_group(named_df, ["id_form"], ["batch_no"])
        .drop("id")
        .join(
            placeholders.select("id_form", "place_key", "id", "parent_key"), "id_form"
        )
        .withColumns(storage_conversions())
    )
    resolved_df, dimension_folders = stage_needed_dimensions(records, store)
    upgraded_df = resolved_df.select(catalog.places.columns)
    places = catalog.places.join(records, "place_key", "left_anti").unionByName(
        upgraded_df
    )
    store.commit(
        dimension_folders,
        replace={"places": store.stage("places", places), "link_changes": None},
    )

    normalized = normalized_columns(
        **{name: name for name in ["brand_id", "top_category", "sub_category", "city"]}
    )
    return (
        denormalize_places(store.catalog())
        .join(placeholders, "place_key", "left_semi")
        .join(
            records.selectExpr("place_key", "batch_no AS source_batch"),
            "place_key",
            "left",
        )
        .withColumns(normalized)
        .select(
            "place_key",
            "id",
            "source_batch",
            "location_name",
            "postal_code",
            "latitude",
            "longitude",
            *normalized,
            "operation_hours",
        )
    )


class Directory(TableStore):
    """The current name, postal code, coordinates and hours of each place, maintained by upserts."""

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "id string, action string, source_batch int, location_name string, postal_code string, "
            "latitude double, longitude double, operation_hours string"
        )
        super().__init__(spark, location, {"entries": schema})

    def entries(self) -> DataFrame:
        """Return each place with the last upsert's `action` and the `source_batch` of its values."""
        return self.read("entries")

    def upsert(self, deliveries: DataFrame, places: DataFrame) -> None:
        """Upsert each place's latest accepted row, unless the existing entry is from a later batch.

        A new directory is seeded from the stored `places`.
        """
        value_columns = [*_DIRECTORY_TEXT_COLUMNS, *_DIRECTORY_NUMERIC_COLUMNS]
        current_df = (
            self.entries()
            if self.version
            else places.selectExpr("*", "int(NULL) AS source_batch")
        )
        updates_df = (
            get_latest_rows(deliveries)
            .withColumn("longitude", wrap_longitude())
            .selectExpr(
                "id_form", f"struct(id, batch_no, {', '.join(value_columns)}) AS new"
            )
        )
        is_unchanged = " AND ".join(
            [f"{name} <=> new.{name}" for name in _DIRECTORY_TEXT_COLUMNS]
            + [
                f"abs({name} - new.{name}) <= {_TOLERANCE_DEGREES}D"
                for name in _DIRECTORY_NUMERIC_COLUMNS
            ]
        )
        action_sql = f"""
            CASE WHEN id IS NULL THEN 'insert'
                 WHEN new IS NULL OR new.batch_no < source_batch THEN 'keep'
                 WHEN {is_unchanged} THEN 'same'
                 ELSE 'update' END"""
        entries = (
            with_id_form(current_df)
            .join(updates_df, "id_form", "full")
            .withColumn("action", F.expr(action_sql))
            .selectExpr(
                "coalesce(id, new.id) AS id",
                "action",
                "IF(action = 'keep', source_batch, new.batch_no) AS source_batch",
                *(
                    f"IF(action = 'keep', {name}, new.{name}) AS {name}"
                    for name in value_columns
                ),
            )
        )
        self.commit(replace={"entries": self.stage("entries", entries)})
