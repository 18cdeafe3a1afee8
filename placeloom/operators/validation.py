"""Validate delivered rows against the delivery schema and deduplicate them by place and batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.binding import evaluate_once
from placeloom.functions.text import is_not_blank, match_form
from placeloom.functions.wkt import FOOTPRINT_KINDS, wkt_kind
from placeloom.operators.joins import materialize_and_join
from placeloom.operators.ordering import top_n_per_group
from placeloom.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_REQUIRED_COLUMNS,
    DELIVERY_MAX_LENGTHS,
)
from placeloom.sources.tables import repartition_if_small

MALFORMED_LINE = "malformed_line"


def row_checks() -> dict[str, Column]:
    """Map each rejection reason to the predicate that detects it. Predicates are never null."""
    too_long_sql = " OR ".join(
        f"length({name}) > {max_length}"
        for name, max_length in DELIVERY_MAX_LENGTHS.items()
    )
    is_valid_footprint = wkt_kind("polygon_wkt").isin(*FOOTPRINT_KINDS).eqNullSafe(True)
    return {
        "missing": F.expr(
            " OR ".join(f"{name} IS NULL" for name in DELIVERY_REQUIRED_COLUMNS)
        ),
        "too_long": F.expr(f"({too_long_sql}) IS TRUE"),
        "nameless_brand": F.expr("brand_id IS NOT NULL AND brand IS NULL"),
        "bad_point": F.expr(
            "(abs(latitude) > 90 OR abs(longitude) >= double('inf')) IS TRUE"
        ),
        "bad_footprint": is_not_blank("polygon_wkt") & ~is_valid_footprint,
    }


def with_rejection_reasons(df: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of the failed `row_checks`, or null for a valid row.

    A row from a malformed CSV line gets `MALFORMED_LINE` as its only reason.
    """
    failed_checks = [
        F.when(predicate, reason) for reason, predicate in row_checks().items()
    ]
    reasons = F.concat_ws(",", *failed_checks)
    if "bad_line" in df.columns:
        reasons = F.when(F.isnull("bad_line"), reasons).otherwise(MALFORMED_LINE)
    return df.withColumn("reasons", evaluate_once(reasons)).withColumn(
        "reasons", F.expr("nullif(reasons, '')")
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    valid_df = with_rejection_reasons(df).where("reasons IS NULL").drop("reasons")
    return valid_df.withColumn("id_form", match_form("id"))


def get_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `with_validation_status` accepts, with a normalized id in `id_form`."""
    return top_n_per_group(
        _filter_valid_rows(df), ["id_form", "batch_no"], DELIVERY_COLUMNS
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest accepted row for each id, by batch number."""
    return top_n_per_group(
        _filter_valid_rows(df), ["id_form"], [F.desc("batch_no"), *DELIVERY_COLUMNS]
    )


def with_validation_status(df: DataFrame) -> DataFrame:
    """Add `reasons` and a `verdict` of 'accepted', 'duplicate' or 'rejected' to every row.

    Among valid rows with the same id and batch, the first when sorted by `DELIVERY_COLUMNS` is
    accepted. Duplicates are detected from the keys alone, so only rows with a duplicate key are
    shuffled. `df` is scanned more than once, so it should be a materialized table.
    """
    keyed_df = df.withColumn("_entry", F.xxhash64(match_form("id"), "batch_no"))
    duplicate_keys_df = (
        keyed_df.groupBy("_entry")
        .agg(F.expr("count(*) AS _n_rivals"))
        .where("_n_rivals > 1")
    )
    validated_df = with_rejection_reasons(
        materialize_and_join(
            repartition_if_small(keyed_df),
            duplicate_keys_df,
            "_entry",
            "left",
            counted="_n_rivals",
        )
    )
    unique_df = validated_df.where("_n_rivals IS NULL").withColumn(
        "has_won", F.lit(True)
    )
    verdict_sql = (
        "IF(reasons IS NOT NULL, 'rejected', IF(has_won, 'accepted', 'duplicate'))"
    )
    return unique_df.union(
        _flag_dedup_winners(validated_df.where("_n_rivals IS NOT NULL"))
    ).selectExpr(*df.columns, f"{verdict_sql} AS verdict", "reasons")


def _flag_dedup_winners(duplicates_df: DataFrame) -> DataFrame:
    """Flag the row to keep in `has_won`. Rows are ranked within each input partition, then the top
    rows are ranked globally. This avoids skew: no single task gets every duplicate of a hot key.
    """

    def is_top_ranked(salt_col: Column | str) -> Column:
        window = Window.partitionBy("id_form", "batch_no", "reasons", salt_col)
        return F.row_number().over(window.orderBy(*DELIVERY_COLUMNS)) == 1

    return (
        duplicates_df.withColumns(
            {"id_form": match_form("id"), "heat": F.spark_partition_id()}
        )
        .withColumn("won_heat", is_top_ranked("heat"))
        .withColumn("lane", F.expr("IF(won_heat, -1, heat)"))
        .withColumn("won_final", is_top_ranked("lane"))
        .selectExpr(*duplicates_df.columns, "won_heat AND won_final AS has_won")
    )
