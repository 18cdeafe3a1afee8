"""Roll back one delivery from a catalog, as if it had never been imported.

Later deliveries are replayed in scratch space on top of the earlier catalog snapshot. The result is
remapped to the current surrogate keys and replaces the tables in a single commit. Places from the
snapshot stay in their existing files, so only places from the later deliveries are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators import dimensions
from placeloom.operators.arrivals import with_id_form
from placeloom.operators.joins import join_table
from placeloom.operators.links import with_parent
from placeloom.plans.importing import import_deliveries
from placeloom.schemas import (
    CATALOG_PRIMARY_KEYS,
    CATALOG_FOREIGN_KEYS,
    DELIVERY_COLUMNS,
    TABLE_SCHEMAS,
)
from placeloom.session import run_concurrently
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.workspace import materialise, scratch_scope

_TABLES = [*CATALOG_PRIMARY_KEYS, "place_tags"]

# These tables reuse their earlier folders; the others are small enough to rewrite in full.
_INCREMENTAL_TABLES = ["places", "link_changes"]

# A (natural key, surrogate key) view of each keyed table.
_NATURAL_KEY_VIEWS: dict[str, Callable[[Catalog], DataFrame]] = {
    "places": lambda catalog: with_id_form(catalog.places).select(
        "id_form", "place_key"
    ),
    "cities": lambda catalog: dimensions.city_keys(catalog.cities),
    "categories": lambda catalog: dimensions.category_keys(catalog.categories),
    "brands": lambda catalog: dimensions.brand_keys(catalog.brands),
    "tag_names": dimensions.tag_keys,
}


class _Delivery(NamedTuple):
    folder: str
    batch_no: int


def withdraw(store: CatalogStore, batch_no: int, source: str = "feed") -> None:
    """Rebuild the catalog without the given batch, preserving the keys of the remaining rows.

    Withdrawing a batch that isn't in the catalog is a no-op. The batch stays marked as completed,
    so it isn't imported again, and the ledger and the quarantine keep its history. Raises
    `ValueError` if places have since been upgraded, appended or merged, as that work would be lost.
    """
    history = _get_replay_history(store, (source, batch_no))
    if history is None:
        return
    base_version, deliveries = history
    with scratch_scope(store.spark) as scratch_dir:
        base_store = store.as_of(base_version)
        replay_store = store.as_of(base_version, f"{scratch_dir}/catalog")
        if deliveries:
            import_deliveries(
                _load_ordered_deliveries(store, deliveries),
                replay_store,
                f"replay-{store.version}",
            )
        staged_folders = store.stage_all(
            _remap_to_current_keys(store.catalog(), replay_store, base_store)
        )
    incremental_folders = {
        table: [*base_store.folders(table), staged_folders[table]]
        for table in _INCREMENTAL_TABLES
    }
    store.commit(
        replace=staged_folders | incremental_folders,
        note={"withdraws": (source, batch_no)},
    )


def _get_replay_history(
    store: CatalogStore, batch: tuple[str, int]
) -> tuple[int, list[_Delivery]] | None:
    """Return the last version without this or any withdrawn batch, and the deliveries to replay.

    Returns None if the batch was never imported, had no rows, or has already been withdrawn.
    """
    if not store.has_completed(*batch):
        return None
    batches_to_undo, deliveries = {batch}, []
    while batches_to_undo:
        note, previous_store = store.note, store.as_of(store.version - 1)
        has_changed = any(
            store.folders(table) != previous_store.folders(table) for table in _TABLES
        )
        if "withdraws" in note:
            if tuple(note["withdraws"]) == batch:
                return None
            batches_to_undo.add(tuple(note["withdraws"]))
        elif "imports" in note and tuple(note["imports"]) in batches_to_undo:
            batches_to_undo.remove(tuple(note["imports"]))
        elif "imports" in note:
            deliveries.append(_Delivery(note["delivered"], note["imports"][1]))
        elif "compacts" not in note and has_changed:
            raise ValueError(
                f"commit {store.version} changed the catalog other than by an import"
            )
        elif batch in batches_to_undo and not previous_store.has_completed(*batch):
            return None
        store = previous_store
    return store.version, deliveries[::-1]


def _load_ordered_deliveries(
    store: CatalogStore, deliveries: list[_Delivery]
) -> DataFrame:
    """Load the accepted rows of deliveries from any source, renumbering `batch_no` in list order."""
    reader = store.spark.read.schema(f"{TABLE_SCHEMAS['place_feed']}, verdict string")
    dfs = []
    for folder, group in groupby(enumerate(deliveries), lambda entry: entry[1].folder):
        map_entries = ", ".join(
            f"{delivery.batch_no}, {index}" for index, delivery in group
        )
        accepted_df = reader.parquet(folder).where("verdict = 'accepted'")
        dfs.append(
            accepted_df.selectExpr(
                *DELIVERY_COLUMNS, f"map({map_entries})[batch_no] AS batch_no"
            )
        )
    return reduce(DataFrame.union, dfs).where("batch_no IS NOT NULL")


def _remap_to_current_keys(
    current_catalog: Catalog, replay_store: CatalogStore, base_store: CatalogStore
) -> dict[str, DataFrame]:
    """Remap the replayed tables to current keys, returning only new rows for `_INCREMENTAL_TABLES`."""
    replayed_catalog = replay_store.catalog()

    def build_key_mapping(table: str) -> DataFrame:
        replayed_df, current_df = (
            _NATURAL_KEY_VIEWS[table](catalog)
            for catalog in (replayed_catalog, current_catalog)
        )
        key_pairs_df = replayed_df.toDF("form", "_key").join(
            current_df.toDF("form", "_kept"), "form"
        )
        return materialise(key_pairs_df.where("_key != _kept").drop("form"))

    actions = (
        lambda table=table: build_key_mapping(table) for table in CATALOG_PRIMARY_KEYS
    )
    key_mappings = dict(
        zip(
            CATALOG_PRIMARY_KEYS,
            run_concurrently(current_catalog.cities.sparkSession, *actions),
        )
    )
    tables = {name: replayed_catalog.table(name) for name in _TABLES}
    tables |= {
        name: replay_store.read_since(name, base_store) for name in _INCREMENTAL_TABLES
    }
    tables["places"] = _remap_place_keys(tables["places"], key_mappings["places"])
    key_references = [
        (table, key, table) for table, key in CATALOG_PRIMARY_KEYS.items()
    ] + CATALOG_FOREIGN_KEYS
    key_references += [
        ("link_changes", column, "places") for column in ("place_key", "parent_key")
    ]
    for table, column, referenced_table in key_references:
        if table == referenced_table == "places":
            continue
        df = tables[table]
        tables[table] = (
            join_table(
                df,
                key_mappings[referenced_table].withColumnRenamed("_key", column),
                column,
                "left",
            )
            .withColumn(column, F.coalesce("_kept", column))
            .select(df.columns)
        )
    return tables


def _remap_place_keys(places_df: DataFrame, key_mapping_df: DataFrame) -> DataFrame:
    """Remap `place_key` and `parent_key`, joining the full-width rows only once."""
    keys_df = with_parent(
        places_df.select("place_key", "parent_key"),
        key_mapping_df.toDF("_key", "_kept_link"),
    )
    remapped_keys_df = join_table(
        keys_df, key_mapping_df.toDF("place_key", "_kept"), "place_key", "left"
    )
    return (
        places_df.join(remapped_keys_df.drop("parent_key"), "place_key")
        .withColumn("place_key", F.coalesce("_kept", "place_key"))
        .withColumn("parent_key", F.coalesce("_kept_link", "parent_key"))
        .select(places_df.columns)
    )
