"""On-disk storage for the catalog that imports append to, and for their audit tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators.joins import fits_broadcast, size_in_memory
from placeloom.schemas import CATALOG_SCHEMAS, DELIVERY_SCHEMA, ENRICHED_PLACES_SCHEMA
from placeloom.session import run_concurrently
from placeloom.sources.table_store import TableStore
from placeloom.sources.tables import cluster_by_location, table_path

LEDGER_COUNT_COLUMNS = [
    "n_rows",
    "n_rejected",
    "n_duplicate",
    "new_brands",
    "new_cities",
    "new_categories",
    "new_tags",
    "new_place_tags",
    "new_places",
    "new_placeholders",
    "links_set",
]

_SCHEMAS = {
    **CATALOG_SCHEMAS,
    "link_changes": "place_key bigint, parent_key bigint, base_version bigint, batch_no int",
    "quarantine": (
        f"{DELIVERY_SCHEMA}, batch_no int, bad_line string, verdict string, reasons string"
    ),
    "notices": "batch_no int, notice string, subject string, detail string, n_rows bigint",
    "redirects": "id string, survivor_id string",
    "ledger": "source string, batch_no int, "
    + ", ".join(f"{column} bigint" for column in LEDGER_COUNT_COLUMNS),
}


class CatalogStore(TableStore):
    """The catalog tables, plus `quarantine`, `notices`, `ledger`, `redirects` and `link_changes`.

    The parent link is the only stored value that an import updates. Updates are appended to
    `link_changes` and merged on read, so the write cost of a delivery is proportional to its own
    size. `plans.maintenance.compact` merges them into the `places` table.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, _SCHEMAS)

    def catalog(self) -> Catalog:
        """Return the committed catalog with the latest parent link changes applied."""
        places_df = self.read("places", ENRICHED_PLACES_SCHEMA)
        if self.folders("link_changes"):
            latest_links_df = (
                self.read("link_changes")
                .groupBy("place_key")
                .agg(
                    F.expr(
                        "max_by(parent_key, struct(base_version, batch_no)) AS changed_to"
                    )
                )
            )
            if fits_broadcast(self.spark, size_in_memory(latest_links_df)):
                latest_links_df = F.broadcast(latest_links_df)
            places_df = (
                places_df.join(latest_links_df, "place_key", "left")
                .withColumn("parent_key", F.coalesce("changed_to", "parent_key"))
                .drop("changed_to")
            )
        return Catalog(
            places_df,
            *(self.read(name) for name in CATALOG_SCHEMAS if name != "places"),
        )

    def start_empty(self) -> CatalogStore:
        """Initialize a new store with empty, typed tables."""
        if not self.version:
            self.commit(replace=dict.fromkeys(CATALOG_SCHEMAS))
        return self

    def start_from(self, folder: str) -> CatalogStore:
        """Initialize a new store from the catalog tables in `folder`, without copying them."""
        if not self.version:
            folder = self.files.qualified(folder)
            self.commit({name: table_path(folder, name) for name in CATALOG_SCHEMAS})
        return self

    def stage(self, table: str, df: DataFrame) -> str:
        """Stage a table. Places are clustered by location so that searches can skip distant ones."""
        return super().stage(
            table, cluster_by_location(df) if table == "places" else df
        )

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Stage several tables concurrently."""
        write_actions = (partial(self.stage, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_actions)))

    def save(self, catalog: Catalog) -> None:
        """Overwrite the stored catalog with the given one."""
        folders = self.stage_all(
            {name: catalog.table(name) for name in CATALOG_SCHEMAS}
        )
        self.commit(replace={**folders, "link_changes": None})
