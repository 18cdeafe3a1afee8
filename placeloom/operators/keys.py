"""Surrogate keys: sequence-based keys for the catalog, and hash keys that are independent of it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import match_form
from placeloom.schemas import CATALOG_PRIMARY_KEYS, CATALOG_FOREIGN_KEYS

_NUM_KEY_BUCKETS = 16_384
_KEY_HEADROOM = 2**40


def get_key_offsets(
    catalog: Catalog, tables: Iterable[str] = CATALOG_PRIMARY_KEYS
) -> dict[str, int]:
    """Return, for each table, the offset above which new surrogate keys can be allocated.

    Dangling foreign keys count as used, so that they never end up referencing a new row.
    """
    tables = list(tables)
    key_columns = [(table, CATALOG_PRIMARY_KEYS[table], table) for table in tables]
    key_columns += [
        foreign_key for foreign_key in CATALOG_FOREIGN_KEYS if foreign_key[2] in tables
    ]
    used_key_dfs = [
        catalog.table(table)
        .selectExpr(f"'{target}' AS target", f"{column} AS key")
        .dropna()
        for table, column, target in key_columns
    ]
    key_ranges = (
        reduce(DataFrame.union, used_key_dfs)
        .groupBy("target")
        .agg(F.min("key"), F.max("key"))
    )
    offsets = dict.fromkeys(tables, 0)
    for table, min_key, max_key in key_ranges.collect():
        offsets[table] = (
            max_key if max_key < 2**63 - _KEY_HEADROOM else min_key - _KEY_HEADROOM
        )
    return offsets


def with_surrogate_keys(
    df: DataFrame, natural_key: str, output_col: str, base: int
) -> DataFrame:
    """Add unique surrogate keys above `base` as `output_col`. Natural keys must be distinct.

    Unlike 64-bit hashes, these can't collide, even across billions of places. Rows are hashed into
    buckets with interleaved sequences, so no single task numbers them all and the keys are
    deterministic across task retries.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_counter").orderBy(natural_key)
    )
    return (
        df.withColumn(
            "_counter", F.expr(f"pmod(xxhash64({natural_key}), {_NUM_KEY_BUCKETS})")
        )
        .withColumn("_turn", row_number)
        .withColumn(
            output_col,
            F.expr(f"{base + 1}L + (_turn - 1L) * {_NUM_KEY_BUCKETS} + _counter"),
        )
        .drop("_counter", "_turn")
    )


def build_hashed_keys(df: DataFrame) -> DataFrame:
    """Build a hashed `surrogate_key` for each `entity` and `natural_key` in the incoming rows.

    The hash depends only on the entity and natural key, so it is stable across loads and systems.
    """
    entity_refs_sql = """
        concat(
            array(
                struct('place' AS entity, array(id) AS parts),
                struct('place' AS entity, array(parent_id) AS parts),
                struct('brand' AS entity, array(brand_id) AS parts),
                struct('city' AS entity, array(country_code, region, city) AS parts),
                struct('category' AS entity, array(top_category) AS parts),
                struct('category' AS entity, array(top_category, sub_category) AS parts)),
            transform(coalesce(split(category_tags, ','), array()), tag ->
                struct('tag' AS entity, array(top_category, tag) AS parts)))"""
    keys_df = (
        df.selectExpr("batch_no", f"inline({entity_refs_sql})")
        .where("size(array_compact(parts)) = size(parts)")
        .withColumn("natural_key", F.array_join(F.transform("parts", match_form), "|"))
        .groupBy("entity", "natural_key")
        .agg(F.expr("min(batch_no) AS first_batch"))
        .withColumn("surrogate_key", F.xxhash64("entity", "natural_key"))
    )
    return require_unique(keys_df, "entity", "surrogate_key")


def require_unique(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the same rows, with a lazy check that fails the job on duplicate keys."""
    key_cols_sql = ", ".join(key_cols)
    raise_error_sql = f"raise_error(concat('two rows share the key ', to_json(struct({key_cols_sql}))))"
    return (
        df.withColumn("_holders", F.count(F.lit(1)).over(Window.partitionBy(*key_cols)))
        .where(f"IF(_holders = 1, true, {raise_error_sql})")
        .drop("_holders")
    )
