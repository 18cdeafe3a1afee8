"""Corpus table schemas, readers and helpers for handling duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators.ordering import top_n_per_group
from placeloom.sources.tables import repartition_if_small, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a corpus table from `<directory>/<name>.parquet`."""
    df = spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(directory, name))
    return repartition_if_small(df) if name in ("documents", "pages") else df


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the first row per id, ordering by all columns ascending with nulls last.

    Rows with a null id are all kept. Only the ids are shuffled unless there are duplicates.
    """
    keyed_df = df.where(F.isnotnull(key))
    if keyed_df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    order_by = [F.asc_nulls_last(column) for column in df.columns]
    return top_n_per_group(keyed_df, [key], order_by).union(df.where(F.isnull(key)))


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return `(doc_id, is_good)` per labelled document: true if every non-null `quality` is 1."""
    return (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.expr("bool_and(quality = 1) AS is_good"))
    )
