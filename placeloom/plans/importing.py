"""Import deliveries of places into a catalog store.

The result is the same as loading the batches sequentially: the first record of a place is kept, a
missing parent gets a placeholder, the latest parent link wins and tags accumulate. However, all
pending batches are processed together, in one pass over the catalog. New rows are partitioned by
the batch that introduced them, and the batches are then committed one at a time, in order. The
delivered rows are retained alongside the catalog so that a batch can be rolled back later.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators import arrivals, dimensions, links
from placeloom.operators.joins import join_table
from placeloom.operators.keys import get_key_offsets, with_surrogate_keys
from placeloom.operators.settings import build_missing_settings
from placeloom.operators.validation import get_accepted_rows, with_validation_status
from placeloom.schemas import CATALOG_PRIMARY_KEYS
from placeloom.session import run_concurrently
from placeloom.sources.catalog_store import LEDGER_COUNT_COLUMNS, CatalogStore
from placeloom.sources.csv_files import read_delivery
from placeloom.sources.tables import cluster_by_location, write_table
from placeloom.sources.workspace import materialise, scratch_scope

# Staged table -> SQL for the names of the ledger metrics that each of its rows increments.
_METRIC_NAME_SQL = {
    "brands": "'new_brands'",
    "cities": "'new_cities'",
    "categories": "'new_categories'",
    "tag_names": "'new_tags'",
    "place_tags": "'new_place_tags'",
    "link_changes": "'links_set'",
    "places": (
        "IF(is_placeholder, 'new_placeholders', 'new_places'), "
        "IF(parent_key IS NULL, NULL, 'links_set')"
    ),
}


def import_deliveries(
    deliveries: DataFrame, store: CatalogStore, source: str = "feed"
) -> None:
    """Import rows with the 17 delivery columns and a `batch_no`.

    The import is idempotent: a batch is identified by its `source` and number and applied once.
    Retrying after a failure completes the import, and rerunning after success is a no-op.
    """
    run = ImportRun(store, source)
    with scratch_scope(store.spark):
        staged = run.stage_dimensions(deliveries)
        run.stage_places(staged)
        run.stage_ledger(staged)
    run.commit()


def import_csv(
    paths: str | list[str], store: CatalogStore, batch_no: int, source: str = "csv"
) -> None:
    """Import CSV files as a single delivery. Malformed lines are quarantined."""
    with scratch_scope(store.spark):
        import_deliveries(read_delivery(store.spark, paths, batch_no), store, source)


def append_places(deliveries: DataFrame, store: CatalogStore) -> DataFrame:
    """Insert only the places with a new id and return them with their source `batch_no`.

    Missing brands, cities and categories are inserted too. Parent links and tags are not imported.
    """
    catalog = store.catalog()
    new_df = arrivals.new_places(get_accepted_rows(deliveries), catalog.places)
    key_offset = get_key_offsets(catalog, ["places"])["places"]
    keyed_df = materialise(
        with_surrogate_keys(new_df, "id_form", "place_key", key_offset)
    )
    resolved_df, dimension_folders = stage_needed_dimensions(keyed_df, store)
    places = resolved_df.withColumn("parent_key", F.lit(None).cast("bigint"))
    folder = store.stage("places", places.select(*catalog.places.columns, "batch_no"))
    store.commit({**dimension_folders, "places": folder})
    return store.spark.read.schema(f"{store.schemas['places']}, batch_no int").parquet(
        folder
    )


def stage_needed_dimensions(
    records: DataFrame, store: CatalogStore
) -> tuple[DataFrame, dict[str, str]]:
    """Stage missing dimension rows; return the records with resolved keys and the staged folders."""
    catalog = store.catalog()
    builders = {
        "brands": dimensions.new_brands,
        "cities": dimensions.new_cities,
        "categories": dimensions.new_categories,
    }
    key_offsets = get_key_offsets(catalog, builders)

    def stage_new_rows(table: str) -> str:
        return store.stage(table, builders[table](records, catalog, key_offsets[table]))

    folders = dict(
        zip(
            builders,
            run_concurrently(
                store.spark, *(partial(stage_new_rows, t) for t in builders)
            ),
        )
    )
    extended_catalog = catalog.extended(
        **{table: store.read_staged(table, folders[table]) for table in folders}
    )
    return dimensions.resolve_keys(records, extended_catalog), folders


@dataclass(frozen=True)
class StagedImport:
    """The validated pending rows, their place key map and the catalog with new dimension rows."""

    checked: DataFrame
    accepted: DataFrame
    register: DataFrame
    catalog: Catalog


@dataclass
class ImportRun:
    """The steps of `import_deliveries`. Staged data is not visible to readers until `commit`."""

    store: CatalogStore
    source: str = "feed"
    _folders: dict[str, str] = field(default_factory=dict)
    _written: dict[str, DataFrame] = field(default_factory=dict)
    _key_bases: dict[str, int] = field(default_factory=dict)
    _delivered: str | None = None

    def _stage(
        self, table: str, df: DataFrame, batch_column: str = "batch_no"
    ) -> DataFrame:
        folder = self._folders[table] = self.store.new_folder(table)
        df = df.withColumn("batch", F.col(batch_column))
        observation = Observation()
        if table == "places":
            df = cluster_by_location(df, "batch")
        if table in CATALOG_PRIMARY_KEYS:
            max_key = F.coalesce(
                F.max(CATALOG_PRIMARY_KEYS[table]), F.lit(self._key_bases[table])
            )
            df = df.observe(observation, max_key.alias(table))
        self._written[table] = write_table(df, folder, partition_by=("batch",))
        if table in CATALOG_PRIMARY_KEYS:
            self._key_bases.update(observation.get)
        return self._written[table]

    def _waiting(self, deliveries: DataFrame) -> DataFrame:
        completed_ranges = json.dumps(self.store.completed(self.source))
        is_completed = f"""
            exists(from_json('{completed_ranges}', 'array<array<int>>'), run ->
                batch_no >= run[0] AND batch_no <= run[1])"""
        return (
            deliveries
            if completed_ranges == "[]"
            else deliveries.where(f"NOT {is_completed}")
        )

    def stage_dimensions(self, deliveries: DataFrame) -> StagedImport:
        """Validate pending batches; stage quarantined rows and new brands, cities and categories."""
        spark = self.store.spark
        catalog = self.store.catalog()
        self._delivered = self.store.new_folder("delivered")
        saved_offsets = self.store.note.get("key_bases")
        validated_df, key_offsets, _ = run_concurrently(
            spark,
            lambda: write_table(
                with_validation_status(self._waiting(deliveries)), self._delivered
            ),
            lambda: saved_offsets or get_key_offsets(catalog),
            lambda: add_missing_settings(self.store),
        )
        self._key_bases.update(key_offsets)
        accepted_df = arrivals.with_id_form(validated_df.where("verdict = 'accepted'"))
        quarantine_df = validated_df.where("verdict != 'accepted'").hint("rebalance")

        def stage_new_rows(table: str, builder: Callable) -> DataFrame:
            return self._stage(
                table, builder(accepted_df, catalog, key_offsets[table]), "first_batch"
            )

        categories, brands, cities, place_key_map, _ = run_concurrently(
            spark,
            lambda: stage_new_rows("categories", dimensions.new_categories),
            lambda: stage_new_rows("brands", dimensions.new_brands),
            lambda: stage_new_rows("cities", dimensions.new_cities),
            lambda: materialise(
                arrivals.build_place_key_map(
                    accepted_df, catalog.places, key_offsets["places"]
                )
            ),
            lambda: self._stage("quarantine", quarantine_df),
        )
        extended_catalog = catalog.extended(
            categories=categories, brands=brands, cities=cities
        )
        return StagedImport(validated_df, accepted_df, place_key_map, extended_catalog)

    def stage_places(self, staged: StagedImport) -> None:
        """Stage places, placeholders, tags, place-tag pairs, link changes and notices."""
        accepted_df = staged.accepted
        catalog = staged.catalog

        def stage_tags() -> None:
            tags = dimensions.build_new_tags(
                accepted_df, catalog, self._key_bases["tag_names"]
            )
            catalog_with_tags = catalog.extended(
                tag_names=self._stage("tag_names", tags, "first_batch")
            )
            self._stage(
                "place_tags",
                _build_new_place_tags(staged, catalog_with_tags),
                "first_batch",
            )

        def stage_link_changes() -> None:
            changes = links.find_link_changes(accepted_df, staged.register)
            base_version = F.lit(self.store.version).cast("bigint")
            self._stage(
                "link_changes", changes.withColumn("base_version", base_version)
            )

        run_concurrently(
            self.store.spark,
            lambda: self._stage("places", _build_new_places(staged)),
            stage_tags,
            stage_link_changes,
            lambda: self._stage(
                "notices", dimensions.build_notices(accepted_df, catalog.brands)
            ),
        )

    def stage_ledger(self, staged: StagedImport) -> None:
        """Stage one ledger entry per batch, with counts aggregated from the staged tables."""
        metrics_df = staged.checked.selectExpr(
            "batch_no", "explode(array('n_rows', 'n_' || verdict))"
        )
        for table, metric_sql in _METRIC_NAME_SQL.items():
            df = self._written[table]
            metrics_df = metrics_df.union(
                df.selectExpr("batch", f"explode(array({metric_sql}))")
            )
        totals = [
            F.expr(f"count_if(counter = '{name}') AS {name}")
            for name in LEDGER_COUNT_COLUMNS
        ]
        ledger = metrics_df.toDF("batch_no", "counter").groupBy("batch_no").agg(*totals)
        self._stage("ledger", ledger.withColumn("source", F.lit(self.source)))

    def commit(self) -> None:
        """Commit each staged batch atomically, in batch order."""
        partitions = {
            table: {
                int(name.removeprefix("batch=")): f"{folder}/{name}"
                for name in self.store.files.names_in(folder)
                if name.startswith("batch=")
            }
            for table, folder in self._folders.items()
        }
        for batch_no in sorted(partitions["ledger"]):
            folders = {
                table: paths[batch_no]
                for table, paths in partitions.items()
                if batch_no in paths
            }
            batch_id = (self.source, batch_no)
            metadata = {
                "imports": batch_id,
                "delivered": self._delivered,
                "key_bases": self._key_bases,
            }
            self.store.commit(folders, completes=batch_id, note=metadata)


def add_missing_settings(store: CatalogStore) -> None:
    """Commit the built-in default for each search setting that the catalog doesn't configure."""
    missing_df = build_missing_settings(store.read("search_settings"))
    if missing_df is not None:
        store.commit({"search_settings": store.stage("search_settings", missing_df)})


def _build_new_places(staged: StagedImport) -> DataFrame:
    """Build new places, resolving place and parent keys from ids so full records are joined once."""
    new_keys = staged.register.where("added_batch IS NOT NULL").select(
        "id_form", "place_key"
    )
    records = arrivals.get_earliest_records(staged.accepted)
    children = materialise(
        records.where("parent_id IS NOT NULL").select("id_form", "parent_id")
    )
    parent_keys = links.with_parent_key(children, staged.register).drop("parent_id")
    resolved_df = dimensions.resolve_keys(
        records.join(new_keys, "id_form").join(parent_keys, "id_form", "left"),
        staged.catalog,
    )
    return resolved_df.selectExpr(
        *staged.catalog.places.columns,
        "batch_no",
        "child_id IS NOT NULL AS is_placeholder",
    )


def _build_new_place_tags(
    staged: StagedImport, catalog_with_tags: Catalog
) -> DataFrame:
    place_tags = arrivals.find_new_place_tags(
        staged.accepted, catalog_with_tags, staged.register
    )
    return (
        join_table(place_tags, dimensions.tag_keys(catalog_with_tags), "tag_form")
        .join(staged.register, "id_form")
        .select("place_key", "tag_key", "first_batch")
    )
