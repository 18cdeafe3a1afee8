"""Resolve parent links: the latest non-null parent wins, and a null keeps the existing link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.text import match_form, normalized_columns
from placeloom.operators.joins import join_table, prefilter_by_keys


def with_parent(df: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the columns of `parents` by joining `parent_key` to its first column.

    Most places have no parent. Those join on their own key instead, to avoid null-key skew.
    """
    join_key, *parent_cols = parents.columns
    keyed_df = df.withColumn("_parent", F.coalesce("parent_key", "place_key"))
    return join_table(
        keyed_df, parents.withColumnRenamed(join_key, "_parent"), "_parent", "left"
    ).selectExpr(
        *df.columns, *(f"IF(parent_key IS NULL, NULL, {c}) AS {c}" for c in parent_cols)
    )


def with_parent_id(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add `parent_id`, the id of the place that `parent_key` references; null if there is none."""
    return with_parent(df, places.selectExpr("place_key", "id AS parent_id"))


def get_parent_ids(children: DataFrame, places: DataFrame) -> DataFrame:
    """Return `(place_key, parent_id)` for the `children` that have a parent link.

    Prefer this when places are already being joined on `place_key`: it reuses that shuffle,
    whereas `with_parent_id` would shuffle the full rows again.
    """
    links = children.where("parent_key IS NOT NULL").select("place_key", "parent_key")
    parent_id = F.min("parent_id").alias("parent_id")
    return with_parent_id(links, places).groupBy("place_key").agg(parent_id)


def prefilter_parents(children: DataFrame, places: DataFrame) -> DataFrame:
    """Prefilter `places` for `with_parent_id` on materialized `children`; extra rows may remain."""
    return prefilter_by_keys(places, children.selectExpr("parent_key AS place_key"))


def with_parent_key(df: DataFrame, place_key_map: DataFrame) -> DataFrame:
    """Resolve `parent_id` to `parent_key` for incoming rows; the inverse of `with_parent_id`.

    `place_key_map` comes from `arrivals.build_place_key_map`.
    """
    parents = place_key_map.selectExpr("id_form AS _parent", "place_key AS parent_key")
    keyed_df = df.withColumn("_parent", F.coalesce(match_form("parent_id"), "id_form"))
    return join_table(keyed_df, parents, "_parent", "left").selectExpr(
        *df.columns, "IF(parent_id IS NULL, NULL, parent_key) AS parent_key"
    )


def find_link_changes(accepted_df: DataFrame, place_key_map: DataFrame) -> DataFrame:
    """Return `(place_key, parent_key, batch_no)` for each change to an existing place's parent."""
    previous_parent_key = F.lag("parent_key").over(
        Window.partitionBy("id_form").orderBy("batch_no")
    )
    links = accepted_df.where("parent_id IS NOT NULL").select(
        "id_form", "parent_id", "batch_no"
    )
    return (
        with_parent_key(links, place_key_map)
        .join(place_key_map, "id_form")
        .withColumn("before", F.coalesce(previous_parent_key, "stored_parent_key"))
        .where("NOT parent_key <=> before AND NOT batch_no <=> added_batch")
        .select("place_key", "parent_key", "batch_no")
    )


def merge_links(accepted_df: DataFrame, places: DataFrame) -> DataFrame:
    """Upsert the latest incoming links into the stored links, keyed by normalized id.

    Each row also has the previously stored parent and a `changed` flag.
    """
    incoming_links = (
        accepted_df.where("parent_id IS NOT NULL")
        .groupBy("id_form")
        .agg(
            F.max_by(match_form("parent_id"), "batch_no").alias("delivered"),
            F.expr("max(batch_no) AS source_batch"),
        )
    )
    stored_links = (
        with_parent_id(places, places)
        .where("parent_id IS NOT NULL")
        .withColumns(normalized_columns(id_form="id", stored_parent_id="parent_id"))
        .select("id_form", "stored_parent_id")
    )
    return incoming_links.join(stored_links, "id_form", "full").selectExpr(
        "id_form AS id",
        "coalesce(delivered, stored_parent_id) AS parent_id",
        "stored_parent_id",
        "source_batch",
        "delivered IS NOT NULL AND NOT delivered <=> stored_parent_id AS changed",
    )
