"""Ranking, sorting and ordered aggregation that stay distributed under heavy data skew."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.sources.workspace import materialise

PART_ROWS = 10_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank` if given.

    Spark applies the limit in each partition before the shuffle, so skewed groups add no cost.
    """
    rank_col = rank or "_rank"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(f"{rank_col} <= {n}").drop("_rank")


def with_global_position(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with their 0-based `position` in a total order, and the row count.

    Range partitioning spreads a hot value across tasks. Only one summary row per partition is
    collected to the driver, to convert partition-local positions to global ones.
    """
    sorted_df = materialise(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("_serial")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_json = json.dumps(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    position = F.expr(f"_serial + from_json('{offsets_json}', 'array<bigint>')[_range]")
    return (
        sorted_df.withColumn("position", position).drop("_range", "_serial"),
        starts[-1],
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Compute each group's exact lower `median`: the value at rank ceil(n / 2) of its n values."""
    sorted_df, _ = with_global_position(
        df.select(*keys, value_col, row_key), [*keys, value_col, row_key]
    )
    median_positions = sorted_df.groupBy(*keys).agg(
        F.expr("min(position) + (count(*) - 1) DIV 2 AS position")
    )
    return sorted_df.join(median_positions, "position", "left_semi").selectExpr(
        *keys, f"{value_col} AS median"
    )


def with_parts(
    df: DataFrame, keys: Sequence[str], order: str, part_rows: int = PART_ROWS
) -> DataFrame:
    """Split each group into chunks of at most `part_rows`, with a `part` ID that follows `order`."""
    return (
        df.repartitionByRange(*keys, order)
        .sortWithinPartitions(*keys, order)
        .withColumn("part", F.expr(f"monotonically_increasing_id() DIV {part_rows}"))
    )


def concat_ordered(text_col: str, order: str) -> Column:
    """Return an aggregate that joins a group's `text_col` values with commas, sorted by `order`.

    Use it in two stages: within each chunk from `with_parts`, then across the chunks. This
    distributes the sort, leaving only concatenation for the final stage.
    """
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order}, {text_col}))).{text_col}, ',')"
    )
