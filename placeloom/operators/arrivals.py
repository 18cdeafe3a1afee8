"""Derive new places, placeholders and place-tag pairs from incoming batches.

Each function processes any number of batches at once, with the same result as applying them in
order. `accepted` is always the output of `validation.get_accepted_rows`: one row per id and batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.geodesy import wrap_longitude
from placeloom.functions.text import match_form, normalized_columns
from placeloom.functions.wkt import normalize_footprint
from placeloom.operators.dimensions import delivered_tags, named_tags
from placeloom.operators.joins import anti_join, join_table, prefilter_by_keys
from placeloom.operators.keys import with_surrogate_keys
from placeloom.operators.ordering import top_n_per_group


def with_id_form(df: DataFrame) -> DataFrame:
    """Add `id_form`, the normalized `id` used for matching."""
    return df.withColumn("id_form", match_form("id"))


def storage_conversions() -> dict[str, Column]:
    """Return the `withColumns` expressions that convert incoming values to their stored format."""
    return {
        "longitude": wrap_longitude(),
        "footprint": normalize_footprint("polygon_wkt"),
    }


def new_places(accepted: DataFrame, places: DataFrame) -> DataFrame:
    """Return the earliest row for each id that is not yet stored."""
    earliest = top_n_per_group(accepted, ["id_form"], ["batch_no"])
    return anti_join(earliest, with_id_form(places), "id_form").withColumns(
        storage_conversions()
    )


def get_earliest_records(accepted: DataFrame) -> DataFrame:
    """Return the record that would create the place for each incoming id or parent id.

    This is the id's own earliest row, unless an earlier batch references it as a parent. In that
    case it is a *placeholder* with a blank name and the location of the child with the smallest id,
    which is recorded in `child_id`.
    """
    empty_string = F.lit("")
    null_string = F.lit(None).cast("string")
    placeholders = accepted.where("parent_id IS NOT NULL").withColumns(
        {
            "child_id": F.col("id"),
            "id": F.col("parent_id"),
            "id_form": match_form("parent_id"),
            **dict.fromkeys(
                ["location_name", "postal_code", "operation_hours"], empty_string
            ),
            **dict.fromkeys(["parent_id", "brand", "brand_id"], null_string),
            **dict.fromkeys(
                ["top_category", "sub_category", "category_tags"], null_string
            ),
        }
    )
    records = placeholders.unionByName(accepted, allowMissingColumns=True)
    return top_n_per_group(records, ["id_form"], ["batch_no", "child_id"]).withColumns(
        storage_conversions()
    )


def new_placeholders(accepted: DataFrame, places: DataFrame) -> DataFrame:
    """Build a placeholder for each parent neither stored nor delivered when first referenced."""
    placeholders = get_earliest_records(accepted).where("child_id IS NOT NULL")
    return anti_join(placeholders, with_id_form(places), "id_form")


def find_missing_parents(df: DataFrame, places: DataFrame) -> DataFrame:
    """Return referenced parents that are not stored and arrive in a later batch or not at all."""
    parent_and_self_sql = """inline(array(
        struct(parent_form AS id_form, own_form AS child),
        struct(own_form AS id_form, string(NULL) AS child)))"""
    missing_parents = (
        df.where("id IS NOT NULL")
        .withColumns(normalized_columns(own_form="id", parent_form="parent_id"))
        .selectExpr("batch_no", parent_and_self_sql)
        .where("id_form IS NOT NULL")
        .groupBy("id_form")
        .agg(
            F.expr("min(batch_no) FILTER (WHERE child IS NOT NULL) AS first_batch"),
            F.expr("count(DISTINCT child) AS n_children"),
            F.expr("min(batch_no) FILTER (WHERE child IS NULL) AS arrived_batch"),
        )
        .where(
            "n_children > 0 AND (arrived_batch IS NULL OR arrived_batch > first_batch)"
        )
    )
    return anti_join(
        missing_parents, with_id_form(places), "id_form"
    ).withColumnRenamed("id_form", "parent_id")


def build_place_key_map(accepted: DataFrame, places: DataFrame, base: int) -> DataFrame:
    """Map the `id_form` of every incoming id and parent id to a `place_key`.

    Existing places keep their key and include their `stored_parent_key`. New places get a surrogate
    key greater than `base`, and `added_batch`, the first batch that references them.
    """
    existing_keys = with_id_form(places).selectExpr(
        "id_form", "place_key AS stored_key", "parent_key AS stored_parent_key"
    )
    references = accepted.withColumn(
        "id_form", F.explode(F.array("id_form", match_form("parent_id")))
    )
    distinct_ids = (
        references.where("id_form IS NOT NULL")
        .groupBy("id_form")
        .agg(F.expr("min(batch_no) AS first_batch"))
        .join(
            prefilter_by_keys(existing_keys, references.select("id_form")),
            "id_form",
            "left",
        )
    )
    return with_surrogate_keys(distinct_ids, "id_form", "new_key", base).selectExpr(
        "id_form",
        "coalesce(stored_key, new_key) AS place_key",
        "stored_parent_key",
        "IF(stored_key IS NULL, first_batch, NULL) AS added_batch",
    )


def find_new_place_tags(
    df: DataFrame, catalog: Catalog, place_keys: DataFrame
) -> DataFrame:
    """Return `(id_form, tag_form, first_batch)` for incoming place-tag pairs not in the catalog.

    `place_keys` must map `id_form` to `place_key` for at least the stored places in `df`.
    """
    key_cols = ["id_form", "tag_form"]
    incoming = (
        with_id_form(delivered_tags(df.where("id IS NOT NULL")))
        .groupBy(key_cols)
        .agg(F.expr("min(batch_no) AS first_batch"))
    )
    existing = catalog.place_tags.join(place_keys, "place_key")
    return anti_join(
        incoming, join_table(existing, named_tags(catalog), "tag_key"), key_cols
    )
