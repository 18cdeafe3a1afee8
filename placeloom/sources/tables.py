"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.grids import z_order_key
from placeloom.functions.text import match_form
from placeloom.functions.wkt import wkt_bbox_unchecked
from placeloom.schemas import ENRICHED_PLACES_SCHEMA, TABLE_SCHEMAS
from placeloom.sources.files import FileSystemClient

# A value in these columns can be many megabytes of JSON. By default, Parquet checks the row group
# size only every 100 rows or more, by which point the row group could exceed a task's memory.
_LARGE_VALUE_COLUMNS = {
    "response",
    "response_part",
    "documents",
    "features",
    "collection",
}
_LARGE_VALUE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# JSON and WKT are mostly digits, which Snappy compresses poorly because it has no entropy coding.
_LONG_TEXT_COLUMNS = _LARGE_VALUE_COLUMNS | {"footprint", "polygon_wkt"}

# Adjacent responses contain many of the same documents. Zstandard only finds matches within a
# page, and at its default level misses most of those that are megabytes apart.
_COMPRESSIBLE_COLUMNS = {"response", "response_part"}
_COMPRESSION_OPTIONS = {
    "parquet.page.size": str(8 * 2**20),
    "parquet.compression.codec.zstd.level": "9",
}

_SPLIT_BYTES = 128 * 2**20
_MIN_REPARTITION_BYTES = 64 * 2**10


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_enriched_places(spark: SparkSession, folder: str) -> DataFrame:
    """Read the places table, including `schemas.PLACE_DERIVED_COLUMNS`."""
    return spark.read.schema(ENRICHED_PLACES_SCHEMA).parquet(
        table_path(folder, "places")
    )


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    options = (
        _LARGE_VALUE_OPTIONS if _LARGE_VALUE_COLUMNS.intersection(df.columns) else {}
    )
    if _LONG_TEXT_COLUMNS.intersection(df.columns):
        options = {**options, "compression": "zstd"}
    if _COMPRESSIBLE_COLUMNS.intersection(df.columns):
        options = {**options, **_COMPRESSION_OPTIONS}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def cluster_by_location(places: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort places in Z-order and add their derived columns, ready for writing.

    Each file and row group then covers a compact area, which enables data skipping for point and
    bounding box filters. `place_key` breaks ties, so a dense location can span several files.
    `leading_cols`, such as a partition column, come first in the sort order.
    """
    return (
        places.withColumn("_curve", z_order_key())
        .orderBy(*leading_cols, "_curve", "place_key")
        .drop("_curve")
        .withColumn("name_form", match_form("location_name"))
        .withColumn("footprint_box", wkt_bbox_unchecked("footprint"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with a few small files across all cores before expensive per-row work.

    A table that already has enough input splits is unchanged, so large tables are never shuffled.
    """
    context = df.sparkSession.sparkContext
    num_cores = context.defaultParallelism
    size_bytes = FileSystemClient(context).bytes_behind(df, most_files=num_cores - 1)
    return (
        df.repartition(num_cores)
        if _MIN_REPARTITION_BYTES < size_bytes < num_cores * _SPLIT_BYTES
        else df
    )
