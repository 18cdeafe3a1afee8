"""Catalog maintenance: compact tables and merge duplicate places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.analytics.duplicates import find_duplicate_clusters_with_keys
from placeloom.functions.text import hash_key, is_not_blank
from placeloom.functions.wkt import has_positions
from placeloom.operators.joins import join_table, materialize_and_join
from placeloom.operators.links import with_parent
from placeloom.schemas import CATALOG_SCHEMAS
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.files import count_files
from placeloom.sources.workspace import materialise

# Tables that imports write alongside the catalog, one folder per batch.
_AUDIT_TABLES = ["quarantine", "notices", "ledger"]


class CompactionError(RuntimeError):
    """The compacted tables differ from the originals, so the compaction was not committed."""


def compact(store: CatalogStore) -> DataFrame:
    """Compact each table's files, clustering places by location and applying link changes.

    All rows are compared before and after the rewrite, and only then are the tables replaced in a
    single commit. Returns the file and row counts per catalog table, before and after.
    """
    catalog = store.catalog()
    before = {name: catalog.table(name) for name in CATALOG_SCHEMAS}
    before |= {
        name: store.read(name) for name in _AUDIT_TABLES if len(store.folders(name)) > 1
    }
    n_files = {name: count_files(store.read(name)) for name in CATALOG_SCHEMAS}
    # Places need no rebalance: clustering by location already splits them into files by size.
    rebalanced = {
        name: df.hint("rebalance") for name, df in before.items() if name != "places"
    }
    folders = store.stage_all(before | rebalanced)
    after = {name: store.read_staged(name, folder) for name, folder in folders.items()}
    table_stats = {
        row.table_name: row for row in _compare_tables(before, after).collect()
    }
    if mismatched := sorted(
        name for name, stats in table_stats.items() if stats.n_differing
    ):
        raise CompactionError(f"rows differ after rewriting {', '.join(mismatched)}")
    store.commit(replace={**folders, "link_changes": None}, note={"compacts": True})

    def format_report_row(name: str) -> str:
        n_rows = table_stats[name][1:3] if name in table_stats else (0, 0)
        counts = [n_files[name], count_files(after[name]), *n_rows]
        return f"('{name}', {', '.join(f'{count}L' for count in counts)})"

    report = store.spark.sql(
        f"VALUES {', '.join(map(format_report_row, CATALOG_SCHEMAS))}"
    )
    return report.toDF(
        "table_name", "files_before", "files_after", "rows_before", "rows_after"
    )


def _compare_tables(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    hashed_dfs = [
        df.select(F.lit(name), hash_key(*df.columns), F.lit(tables is before))
        for tables in (before, after)
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, hashed_dfs)
        .toDF("table_name", "digest", "is_old")
        .groupBy("table_name", "digest")
        .agg(
            F.expr("count_if(is_old) AS n_old"), F.expr("count_if(NOT is_old) AS n_new")
        )
        .groupBy("table_name")
        .agg(
            F.sum("n_old"),
            F.sum("n_new"),
            F.expr("count_if(n_old != n_new) AS n_differing"),
        )
    )


def merge_duplicates(store: CatalogStore) -> DataFrame:
    """Merge each cluster from `find_duplicate_clusters_with_keys` into its survivor in one commit.

    A survivor's missing brand, category, hours or footprint is filled from the member with the
    smallest id that has one. The duplicates' tags and child places move to the survivor, and
    `redirects` maps their ids to it. Returns the removed places with their `survivor_key`.
    """
    catalog = store.catalog()
    members = materialise(find_duplicate_clusters_with_keys(catalog.places))
    removed_df = members.where("place_key != survivor_key")
    survivor_map = removed_df.select("place_key", "survivor_key")
    place_tags = (
        join_table(catalog.place_tags, survivor_map, "place_key", "left")
        .selectExpr("coalesce(survivor_key, place_key) AS place_key", "tag_key")
        .distinct()
    )
    redirect_updates = removed_df.selectExpr(
        "id AS survivor_id", "survivor_id AS next_id"
    )
    redirects = (
        join_table(store.read("redirects"), redirect_updates, "survivor_id", "left")
        .selectExpr("id", "coalesce(next_id, survivor_id) AS survivor_id")
        .union(removed_df.select("id", "survivor_id"))
    )
    places = _build_surviving_places(catalog.places, members, survivor_map)
    folders = store.stage_all(
        {"places": places, "place_tags": place_tags, "redirects": redirects}
    )
    store.commit(replace={**folders, "link_changes": None})
    return removed_df


def _build_surviving_places(
    places: DataFrame, members: DataFrame, survivor_map: DataFrame
) -> DataFrame:
    presence_checks = {
        "brand_key": F.isnotnull("brand_key"),
        "category_key": F.isnotnull("category_key"),
        "operation_hours": is_not_blank("operation_hours"),
        "footprint": has_positions("footprint"),
    }
    # The survivor has the smallest id in its cluster, so its own values take precedence.
    sort_key = F.struct("id", "place_key")
    best_values = (
        places.join(members.select("place_key", "survivor_key"), "place_key")
        .groupBy(F.expr("survivor_key AS survivor"))
        .agg(
            *(
                F.min_by(c, F.when(is_present, sort_key)).alias(f"best_{c}")
                for c, is_present in presence_checks.items()
            )
        )
        .withColumnRenamed("survivor", "place_key")
    )
    remaining_df = join_table(places, survivor_map, "place_key", "left_anti")
    parent_key_sql = (
        "IF(survivor_key IS NULL, parent_key, nullif(survivor_key, place_key))"
    )
    return (
        materialize_and_join(
            with_parent(remaining_df, survivor_map), best_values, "place_key", "left"
        )
        .withColumns(
            {column: F.coalesce(f"best_{column}", column) for column in presence_checks}
        )
        .withColumn("parent_key", F.expr(parent_key_sql))
        .select(places.columns)
    )
