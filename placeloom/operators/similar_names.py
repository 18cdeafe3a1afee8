"""Fuzzy-match nearby listings by name.

Distinct names are compared once per neighbourhood, regardless of how many listings share them.
Neighbourhoods with many distinct names use deletion variants as blocking keys. Similar names always
share a variant, so no matches are lost (Bocek, Hunt and Stiller, 2007).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions import geodesy
from placeloom.functions.grids import cube_key, cube_keys_within
from placeloom.functions.text import is_not_blank, match_form
from placeloom.operators.joins import (
    balanced_join,
    repartition_evenly,
    measure_and_join,
    join_table,
    materialize_and_join,
    materialize_and_measure,
)
from placeloom.sources.workspace import materialise

# Side lengths of a neighbourhood cube and of a region, as multiples of the match radius.
_CUBE_RADII = 3
_REGION_RADII = 100


def deletion_variants_sql(name: str, max_edits: int) -> str:
    """Return SQL for a name and all its variants with up to `max_edits` characters deleted."""
    return f"""
        aggregate(sequence(1, {max_edits}), array({name}), (texts, edit) ->
            array_distinct(flatten(transform(texts, text ->
                transform(sequence(1, length(text) + 1), i -> overlay(text, '', i, 1))))))"""


def build_listings(places_df: DataFrame, *columns: str) -> DataFrame:
    """Return places with a non-blank name, with `columns`, a normalized `name` and a position."""
    return (
        places_df.where(is_not_blank("location_name"))
        .select(
            *columns, "latitude", "longitude", match_form("location_name").alias("name")
        )
        .withColumns(geodesy.position())
    )


@dataclass(frozen=True)
class MatchThresholds:
    """Maximum distance and name edit distance for two rows from `build_listings` to match."""

    radius_m: float = 50.0
    max_edits: int = 2
    crowded_names: int = 256

    @property
    def _side(self) -> str:
        return f"{_CUBE_RADII * self.radius_m}D"

    def _at_home(self, df: DataFrame) -> DataFrame:
        return df.withColumn("cube", cube_key("", self._side))

    def _visiting(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cube", F.explode(cube_keys_within("", self._side, f"{self.radius_m}D"))
        )

    def pooled_names(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return, per cube, the names of left listings inside it and right listings within range.

        Names are compared within their `pool`, which is normally the cube. Cubes with many names
        share one pool per region, because they contain largely the same names.
        """
        return self._pooled_names(self._at_home(left_df), self._visiting(right_df))

    def _pooled_names(
        self, left_cubes_df: DataFrame, right_cubes_df: DataFrame
    ) -> DataFrame:
        left_cubes_df = left_cubes_df.selectExpr(
            "cube", "name", "x", "y", "z", "true AS is_home"
        )
        right_cubes_df = right_cubes_df.selectExpr(
            "cube", "name", "x", "y", "z", "false"
        )
        names_df = materialise(
            left_cubes_df.union(right_cubes_df)
            .groupBy("cube", "name")
            .agg(
                F.expr("any(is_home) AS is_home"),
                F.expr("count_if(NOT is_home) AS n_other"),
                F.min(cube_key("", f"{_REGION_RADII * self.radius_m}D")).alias(
                    "region"
                ),
            )
        )
        pools_df = (
            names_df.groupBy("cube")
            .agg(
                F.expr("any(is_home) AND any(n_other > 0) AS has_pairs"),
                F.expr(f"count(*) > {self.crowded_names} AS is_crowded"),
                F.expr("min(region) AS region"),
            )
            .where("has_pairs")
            .selectExpr("cube", "is_crowded", "IF(is_crowded, region, cube) AS pool")
        )
        return materialize_and_join(names_df, pools_df, "cube")

    def blocks(self, pooled_df: DataFrame) -> DataFrame:
        """Return the blocking keys for the output of `pooled_names`, as `(block, pool, name)`."""
        variants_sql = f"IF(is_crowded, {deletion_variants_sql('name', self.max_edits)}, array(''))"
        return (
            repartition_evenly(pooled_df, "pool", "name")
            .select("pool", "is_crowded", "name")
            .distinct()
            .selectExpr(
                f"explode(transform({variants_sql}, s -> xxhash64(pool, s)))",
                "pool",
                "name",
            )
            .toDF("block", "pool", "name")
        )

    def nearby_names(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Pair each left listing with every similar right-side `other_name` that may be in range.

        `name_edits` is the edit distance, and `n_other` counts candidate listings with that name.
        """
        return self._nearby_names(self._at_home(left_df), self._visiting(right_df))

    def _nearby_names(
        self, left_cubes_df: DataFrame, right_cubes_df: DataFrame
    ) -> DataFrame:
        pooled_df = self._pooled_names(left_cubes_df, right_cubes_df)
        left_names_df = pooled_df.where("is_home").select("pool", "cube", "name")
        fuzzy_df = left_names_df.join(
            self._similar_within_pools(pooled_df), ["pool", "name"]
        )
        exact_df = left_names_df.selectExpr(
            "*", "name AS other_name", "0 AS name_edits"
        )
        right_names_df = pooled_df.where("n_other > 0").selectExpr(
            "cube", "name AS other_name", "n_other"
        )
        similar_df = (
            fuzzy_df.unionByName(exact_df)
            .join(right_names_df, ["cube", "other_name"])
            .drop("pool")
        )
        return materialize_and_join(left_cubes_df, similar_df, ["cube", "name"])

    def _similar_within_pools(self, pooled_df: DataFrame) -> DataFrame:
        """Return each pool's pairs of distinct names within `max_edits`, in both directions."""
        blocks = materialize_and_measure(self.blocks(pooled_df))
        other_blocks_df = blocks.rows.toDF("block", "other_pool", "other")
        within_edits_sql = f"levenshtein(name, other, {self.max_edits}) >= 0"
        is_similar = F.expr(
            f"pool = other_pool AND name < other AND {within_edits_sql}"
        )
        symmetric_pairs_sql = "stack(2, name, other, other, name) AS (name, other_name)"
        return (
            balanced_join(blocks.rows, other_blocks_df, blocks, "block", is_similar)
            .selectExpr(
                "pool", "levenshtein(name, other) AS name_edits", symmetric_pairs_sql
            )
            .distinct()
        )

    def pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return all matching pairs of left and right listings, with `name_edits` and `distance_m`.

        Right-side columns are prefixed with `right_`. Listings in sparse cubes are joined directly,
        in one shuffle. Matching distinct names first is only worth the cost in dense cubes.
        """
        left_cubes_df = self._at_home(left_df)
        right_cubes_df = self._visiting(right_df)
        cube_counts_df = (
            left_cubes_df.select("cube")
            .union(right_cubes_df.select("cube"))
            .groupBy("cube")
            .count()
        )
        dense_cubes_df = materialise(
            cube_counts_df.where(f"count > {self.crowded_names}").select("cube")
        )
        dense_left_df, dense_right_df, sparse_left_df, sparse_right_df = (
            join_table(df, dense_cubes_df, "cube", how)
            for how in ("left_semi", "left_anti")
            for df in (left_cubes_df, right_cubes_df)
        )
        right_aliases = [f"{column} AS right_{column}" for column in right_df.columns]
        within_radius = geodesy.chord("", "right_") <= geodesy.distance_to_chord(
            f"{self.radius_m}D"
        )
        edit_distance = F.when(
            within_radius, F.levenshtein("name", "right_name", self.max_edits)
        )
        sparse_pairs_df = (
            sparse_left_df.join(
                sparse_right_df.selectExpr("cube", *right_aliases).hint("merge"), "cube"
            )
            .withColumn("name_edits", edit_distance)
            .where("name_edits >= 0")
        )
        probes_df = self._nearby_names(dense_left_df, dense_right_df).withColumn(
            "bucket", F.xxhash64("cube", "other_name")
        )
        candidates_df = dense_right_df.selectExpr(
            "xxhash64(cube, name) AS bucket", *right_aliases
        )
        dense_pairs_df = measure_and_join(
            candidates_df,
            probes_df,
            "bucket",
            within_radius & F.expr("right_name = other_name"),
        )
        output_columns = dense_pairs_df.drop(
            "bucket", "cube", "other_name", "n_other"
        ).columns
        return (
            dense_pairs_df.select(output_columns)
            .union(sparse_pairs_df.select(output_columns))
            .withColumn("distance_m", geodesy.short_distance("", "right_"))
        )
