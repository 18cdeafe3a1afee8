"""Look up existing rows and build new ones for the brand, city, category and tag dimensions.

Each dimension has a natural key of normalized values in a column named `<entity>_form`. New rows
use the lexicographically smallest spelling from the first batch that contains them, and record that
batch in `first_batch`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import match_form
from placeloom.operators.joins import anti_join, join_table, prefetch_sizes
from placeloom.operators.keys import with_surrogate_keys


def _normalized_key(*columns: str) -> Column:
    return F.array(*map(match_form, columns))


def _category_natural_key() -> Column:
    return F.when(F.isnull("sub_category"), _normalized_key("top_category")).otherwise(
        _normalized_key("top_category", "sub_category")
    )


def _build_key_lookup(
    table: DataFrame, key_col: str, natural_key_col: str, *columns: str
) -> DataFrame:
    """Build a lookup with one surrogate key per natural key, even if `table` has duplicates."""
    key_parts = {f"_part{i}": match_form(column) for i, column in enumerate(columns)}
    return (
        table.dropna(subset=list(columns))
        .withColumns(key_parts)
        .groupBy(*key_parts)
        .agg(F.expr(f"min({key_col}) AS {key_col}"))
        .selectExpr(f"array({', '.join(key_parts)}) AS {natural_key_col}", key_col)
    )


def _root_categories(categories: DataFrame) -> DataFrame:
    return categories.where("parent_key IS NULL").selectExpr(
        "category_key AS top_category_key", "name AS root"
    )


def brand_keys(brands: DataFrame) -> DataFrame:
    """Return a lookup of brand keys by brand id, ignoring the brand name."""
    return _build_key_lookup(brands, "brand_key", "brand_form", "brand_id")


def city_keys(cities: DataFrame) -> DataFrame:
    """Return a lookup of city keys by name, region and country."""
    return _build_key_lookup(
        cities, "city_key", "city_form", "name", "region", "country_code"
    )


def root_keys(categories: DataFrame) -> DataFrame:
    """Return a lookup of root category keys by name, ignoring child categories."""
    return _build_key_lookup(
        _root_categories(categories), "top_category_key", "root_form", "root"
    )


def category_keys(categories: DataFrame) -> DataFrame:
    """Return a lookup of category keys: roots by name, children by root name and own name."""
    children = categories.join(
        _root_categories(categories), F.expr("parent_key = top_category_key")
    )
    child_lookup = _build_key_lookup(
        children, "category_key", "category_form", "root", "name"
    )
    return child_lookup.union(root_keys(categories))


def named_tags(catalog: Catalog) -> DataFrame:
    """Return the stored tags that have a name and a root category, with their `tag_form`."""
    return (
        catalog.tag_names.where("name IS NOT NULL")
        .join(_root_categories(catalog.categories), "top_category_key")
        .withColumn("tag_form", _normalized_key("root", "name"))
    )


def tag_keys(catalog: Catalog) -> DataFrame:
    """Return a lookup of tag keys by root category name and tag name."""
    return _build_key_lookup(named_tags(catalog), "tag_key", "tag_form", "root", "name")


def resolve_keys(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `brand_key`, `city_key`, `top_category_key` and `category_key`; null where not found."""
    lookups = [
        (_normalized_key("brand_id"), brand_keys(catalog.brands)),
        (_normalized_key("top_category"), root_keys(catalog.categories)),
        (_category_natural_key(), category_keys(catalog.categories)),
        (_normalized_key("city", "region", "country_code"), city_keys(catalog.cities)),
    ]
    prefetch_sizes(*(lookup for _, lookup in lookups))
    for natural_key, lookup in lookups:
        join_key = lookup.columns[0]
        rows = join_table(
            rows.withColumn(join_key, natural_key), lookup, join_key, "left"
        ).drop(join_key)
    return rows


def delivered_tags(rows: DataFrame) -> DataFrame:
    """Explode `category_tags` into `tag` and `tag_form`, keeping padded and empty tokens."""
    return (
        rows.where("top_category IS NOT NULL")
        .withColumn("tag", F.expr("explode(split(category_tags, ','))"))
        .withColumn("tag_form", _normalized_key("top_category", "tag"))
    )


def skipped_tags(rows: DataFrame) -> DataFrame:
    """Return rows whose tags cannot be stored because the required top category is missing."""
    return rows.where("category_tags IS NOT NULL AND top_category IS NULL")


def build_notices(accepted: DataFrame, brands: DataFrame) -> DataFrame:
    """Report values ignored in accepted rows: conflicting brand names and skipped tags."""
    brand_names = brands.select(match_form("brand_id").alias("brand_form"), "name")
    renamed = (
        join_table(
            accepted.withColumn("brand_form", match_form("brand_id")),
            brand_names,
            "brand_form",
        )
        .where(match_form("brand") != match_form("name"))
        .selectExpr(
            "batch_no",
            "'renamed_brand' AS notice",
            "brand_id AS subject",
            "brand AS detail",
        )
    )
    skipped = skipped_tags(accepted).selectExpr(
        "batch_no", "'skipped_tags'", "id", "category_tags"
    )
    return (
        renamed.union(skipped)
        .groupBy(renamed.columns)
        .agg(F.expr("count(*) AS n_rows"))
    )


def _build_new_dimension_rows(
    incoming: DataFrame, lookup: DataFrame, base: int, *attribute_exprs: str
) -> DataFrame:
    """Deduplicate incoming rows and assign surrogate keys to those missing from `lookup`.

    `lookup` has two columns: the natural key and the surrogate key. Each new row takes its
    attributes from the first batch that contains it.
    """
    natural_key_col, key_col = lookup.columns
    first_seen = F.expr(
        f"min(struct(batch_no AS first_batch, {', '.join(attribute_exprs)})) AS first"
    )
    deduped = (
        incoming.groupBy(natural_key_col)
        .agg(first_seen)
        .select(natural_key_col, "first.*")
    )
    return with_surrogate_keys(
        anti_join(deduped, lookup, natural_key_col), natural_key_col, key_col, base
    )


def new_brands(rows: DataFrame, catalog: Catalog, base: int) -> DataFrame:
    """Return brands whose id is not yet stored. Existing brand names are never updated."""
    incoming = rows.dropna(subset=["brand_id", "brand"]).withColumn(
        "brand_form", _normalized_key("brand_id")
    )
    new_rows = _build_new_dimension_rows(
        incoming, brand_keys(catalog.brands), base, "brand_id", "brand AS name"
    )
    return new_rows.select(*catalog.brands.columns, "first_batch")


def new_cities(rows: DataFrame, catalog: Catalog, base: int) -> DataFrame:
    """Return the (city, region, country) combinations that are not yet stored."""
    key_cols = ["city", "region", "country_code"]
    incoming = rows.dropna(subset=key_cols).withColumn(
        "city_form", _normalized_key(*key_cols)
    )
    new_rows = _build_new_dimension_rows(
        incoming,
        city_keys(catalog.cities),
        base,
        "city AS name",
        "region",
        "country_code",
    )
    return new_rows.select(*catalog.cities.columns, "first_batch")


def new_categories(rows: DataFrame, catalog: Catalog, base: int) -> DataFrame:
    """Return new root and child categories with their `level` and normalized `root` name."""
    unpivot_sql = "stack(2, 1, top_category, 2, sub_category) AS (level, name)"
    incoming = (
        rows.where("top_category IS NOT NULL")
        .withColumn("path", _normalized_key("top_category", "sub_category"))
        .selectExpr("batch_no", "path", unpivot_sql)
        .where("name IS NOT NULL")
        .withColumn("category_form", F.expr("slice(path, 1, level)"))
    )
    new_rows = _build_new_dimension_rows(
        incoming, category_keys(catalog.categories), base, "name", "level"
    )
    roots = root_keys(catalog.categories).union(
        new_rows.where("level = 1").select("category_form", "category_key")
    )
    return (
        new_rows.withColumn("root_form", F.expr("slice(category_form, 1, 1)"))
        .join(roots, "root_form")
        .withColumn("parent_key", F.expr("IF(level = 2, top_category_key, NULL)"))
        .selectExpr(
            *catalog.categories.columns, "first_batch", "level", "root_form[0] AS root"
        )
    )


def build_new_tags(rows: DataFrame, catalog: Catalog, base: int) -> DataFrame:
    """Return new tags with their normalized `root` name. The root must already be in `catalog`."""
    new_rows = _build_new_dimension_rows(
        delivered_tags(rows), tag_keys(catalog), base, "tag AS name"
    )
    return (
        new_rows.withColumn("root_form", F.expr("slice(tag_form, 1, 1)"))
        .join(root_keys(catalog.categories), "root_form")
        .selectExpr(*catalog.tag_names.columns, "first_batch", "root_form[0] AS root")
    )
