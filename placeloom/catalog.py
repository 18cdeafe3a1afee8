"""The normalised catalog: seven tables, held as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeloom.schemas import CATALOG_SCHEMAS, PLACE_DERIVED_COLUMNS
from placeloom.sources.tables import read_enriched_places, read_table


@dataclass(frozen=True)
class Catalog:
    """Places with their cities, two-level categories, brands and tags, and the search settings.

    `hinted_places` is the `places` table plus any stored `schemas.PLACE_DERIVED_COLUMNS`.
    """

    hinted_places: DataFrame
    cities: DataFrame
    categories: DataFrame
    brands: DataFrame
    tag_names: DataFrame
    place_tags: DataFrame
    search_settings: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Catalog:
        """Build a catalog from a mapping of table names to DataFrames."""
        return cls(*(tables[name] for name in CATALOG_SCHEMAS))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Catalog:
        """Read a catalog from a folder with one `<table>.parquet` per table."""
        other_tables = (
            read_table(spark, folder, name)
            for name in CATALOG_SCHEMAS
            if name != "places"
        )
        return cls(read_enriched_places(spark, folder), *other_tables)

    @property
    def places(self) -> DataFrame:
        return self.hinted_places.drop(*PLACE_DERIVED_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def extended(self, **new_rows: DataFrame) -> Catalog:
        """Return a catalog with rows appended to the named tables. Extra columns are dropped."""
        tables = {name: self.table(name) for name in CATALOG_SCHEMAS}
        for name, df in new_rows.items():
            tables[name] = tables[name].unionByName(df.select(tables[name].columns))
        return Catalog.of(tables)
