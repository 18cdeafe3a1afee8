"""Reports on the catalog's contents and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.grids import map_tile
from placeloom.functions.text import (
    is_blank,
    is_not_blank,
    match_form,
    normalized_columns,
)
from placeloom.functions.wkt import has_positions
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.views import category_paths, with_brand, with_category
from placeloom.schemas import (
    CATALOG_PRIMARY_KEYS,
    CATALOG_FOREIGN_KEYS,
    CATALOG_SCHEMAS,
)
from placeloom.sources.workspace import materialise


def compute_column_counts(catalog: Catalog) -> DataFrame:
    """Count rows, nulls and exact distinct values for every column of every table, even if empty."""
    unpivoted_tables, placeholder_rows = [], []
    for table in CATALOG_SCHEMAS:
        df = catalog.table(table)
        placeholder_rows += [
            f"('{table}', '{column}', string(NULL), 0L)" for column in df.columns
        ]
        # Adding zero normalises -0.0 to 0.0, so the two count as one value.
        stack_args = ", ".join(
            f"'{column}', string({column}{' + 0D' if dtype == 'double' else ''})"
            for column, dtype in df.dtypes
        )
        unpivoted_tables.append(
            df.selectExpr(f"'{table}'", f"stack({len(df.columns)}, {stack_args})", "1L")
        )
    placeholders = catalog.places.sparkSession.sql(
        f"VALUES {', '.join(placeholder_rows)}"
    )
    return (
        reduce(
            DataFrame.union,
            unpivoted_tables,
            placeholders.toDF("table_name", "column_name", "value", "n"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(DISTINCT value) AS n_distinct"),
        )
    )


def find_dangling_references(catalog: Catalog) -> DataFrame:
    """Find the values of each foreign key (`link`) with no target row, and count their references."""

    def find_missing_keys(table: str, column: str, target_table: str) -> DataFrame:
        referencing_rows = catalog.table(table)
        return (
            referencing_rows.where(f"{column} IS NOT NULL")
            .groupBy(
                F.lit(f"{table}.{column}").alias("link"),
                F.col(column).alias("missing_key"),
            )
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(f"min({referencing_rows.columns[0]}) AS first_row_key"),
            )
            .join(
                catalog.table(target_table),
                F.expr(f"missing_key = {CATALOG_PRIMARY_KEYS[target_table]}"),
                "left_anti",
            )
        )

    return reduce(
        DataFrame.union,
        (find_missing_keys(*foreign_key) for foreign_key in CATALOG_FOREIGN_KEYS),
    )


def expand_categories(catalog: Catalog) -> DataFrame:
    """Map each search term (`asked`) to the categories it matches; '' means no category filter."""
    place_counts = catalog.places.groupBy("category_key").count()
    return (
        category_paths(catalog.categories)
        .join(place_counts, "category_key", "left")
        .withColumn(
            "asked",
            F.explode(F.array_distinct(F.array(F.lit(""), match_form("top_category")))),
        )
        .selectExpr(
            "asked",
            "category_key",
            "top_category AS category",
            "sub_category",
            "coalesce(count, 0) AS n_places",
        )
    )


def _normalize_cities(catalog: Catalog) -> DataFrame:
    column_exprs = normalized_columns(
        country_code="country_code", region="region", city="name"
    )
    return catalog.cities.withColumns(column_exprs).drop("name")


def rollup_by_geography(catalog: Catalog) -> DataFrame:
    """Roll up catalog size and completeness metrics by city, region and country, and overall."""
    count_conditions = {
        "n_places": F.lit(True),
        "n_placeholders": is_blank("location_name"),
        "n_uncategorised": F.isnull("category_key"),
        "n_with_hours": is_not_blank("operation_hours"),
        "n_with_footprint": has_positions("footprint"),
    }
    by_city_and_brand = (
        catalog.places.groupBy("city_key", "brand_key")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(_normalize_cities(catalog), "city_key")
    )
    agg_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_conditions
    ]
    agg_exprs.append(F.expr("count(DISTINCT brand_key) AS n_brands"))
    levels = ["country_code", "region", "city"]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'country' END AS level"
    subtotals = by_city_and_brand.groupingSets(
        [levels[:n] for n in (1, 2, 3)], *levels
    ).agg(F.expr(level_sql), *agg_exprs)
    grand_total = by_city_and_brand.agg(F.expr("'all' AS level"), *agg_exprs)
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .fillna("", levels)
        .select("level", *levels, *count_conditions, "n_brands")
    )


def find_top_brands(catalog: Catalog, n: int = 3) -> DataFrame:
    """Return the top `n` brands by place count per region and top category, with market share."""
    market_columns = ["country_code", "region", "top_category"]
    place_counts = catalog.places.groupBy(
        "city_key", "category_key", "brand_key"
    ).count()
    brand_counts = materialise(
        with_brand(with_category(place_counts, catalog.categories), catalog.brands)
        .join(_normalize_cities(catalog), "city_key")
        .groupBy(*market_columns, "brand_key", "brand_id", "brand")
        .agg(
            F.expr("sum(count) AS n_places"),
            F.expr("count(DISTINCT city_key) AS n_cities"),
        )
    )
    return (
        top_n_per_group(
            brand_counts,
            market_columns,
            [F.desc("n_places"), "brand_id"],
            n,
            rank="brand_rank",
        )
        .join(
            brand_counts.groupBy(market_columns).agg(
                F.expr("sum(n_places) AS n_market")
            ),
            market_columns,
        )
        .selectExpr(
            *market_columns,
            "brand_rank",
            "brand_id",
            "brand",
            "n_places",
            "n_cities",
            "n_places / n_market AS share",
        )
    )


def compute_tag_cooccurrence(catalog: Catalog) -> DataFrame:
    """Compute counts and `lift` for each pair of co-occurring tags within a top category.

    The number of tags per place is bounded by its top category's vocabulary. Places with the same
    tag set are pre-aggregated before the pairs are generated.
    """
    tag_sets = materialise(
        catalog.place_tags.join(catalog.places, "place_key", "left_semi")
        .join(catalog.tag_names.where(is_not_blank("name")), "tag_key")
        .groupBy("place_key", "top_category_key")
        .agg(F.expr("sort_array(collect_set(name)) AS tags"))
        .groupBy("top_category_key", "tags")
        .count()
    )
    category_totals = tag_sets.groupBy("top_category_key").agg(
        F.expr("sum(count) AS n_tagged")
    )
    tag_counts = (
        tag_sets.selectExpr("*", "explode(tags) AS tag")
        .groupBy("top_category_key", "tag")
        .agg(F.expr("sum(count) AS n"))
    )
    return (
        tag_sets.selectExpr("*", "posexplode(tags) AS (i, tag_a)")
        .selectExpr("*", "explode(slice(tags, i + 2, size(tags))) AS tag_b")
        .groupBy("top_category_key", "tag_a", "tag_b")
        .agg(F.expr("sum(count) AS n_both"))
        .join(
            tag_counts.toDF("top_category_key", "tag_a", "n_a"),
            ["top_category_key", "tag_a"],
        )
        .join(
            tag_counts.toDF("top_category_key", "tag_b", "n_b"),
            ["top_category_key", "tag_b"],
        )
        .join(category_totals, "top_category_key")
        .selectExpr(
            "top_category_key",
            "tag_a",
            "tag_b",
            "n_both",
            "n_a",
            "n_b",
            "double(n_both) * n_tagged / (double(n_a) * n_b) AS lift",
        )
    )


def count_places_per_tile(
    places: DataFrame, zooms: Sequence[int] = (4, 8, 12, 16)
) -> DataFrame:
    """Count places and brands per web map tile, deriving lower zooms from the highest by bit shift."""
    max_zoom = max(zooms)
    return (
        places.withColumns(map_tile(str(max_zoom)))
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
                for axis in ("tile_x", "tile_y")
            ),
        )
        .agg(
            F.expr("count(*) AS n_places"),
            F.expr("count(brand_key) AS n_branded"),
            F.expr("count(DISTINCT brand_key) AS n_brands"),
        )
    )
