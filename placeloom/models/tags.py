"""Suggest tags by their frequency among places sharing a brand, sub-category or name token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import is_not_blank
from placeloom.models.clues import IS_HELD_OUT, name_features, value_features
from placeloom.operators.joins import measure_and_join
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.views import with_category
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise

# Down-weight rare features by adding this pseudo-count of places without the tag.
_SMOOTHING_PLACES = 3
_FEATURE_WEIGHT_SQL = """
    CASE substring_index(clue, ':', 1)
        WHEN 'brand_key' THEN 3D WHEN 'top_category_key' THEN 0.1D ELSE 1D END"""


class TagModel:
    """Tag recommender trained on tagged places outside the holdout set.

    Only tags that belong to a place's own top category are considered.
    """

    def __init__(self, catalog: Catalog):
        self._eligible = catalog.tag_names.where(is_not_blank("name")).select(
            "top_category_key", "tag_key"
        )
        known_tags = (
            catalog.place_tags.join(self._eligible, "tag_key")
            .groupBy("place_key", "top_category_key")
            .agg(F.expr("collect_set(tag_key) AS known"))
        )
        role_sql = (
            "CASE WHEN known IS NULL THEN 'untagged' "
            f"WHEN {IS_HELD_OUT} THEN 'held_out' END AS role"
        )
        features = F.concat(
            name_features(),
            value_features("brand_key", "category_key", "top_category_key"),
        )
        self._places = materialise(
            with_category(repartition_if_small(catalog.places), catalog.categories)
            .withColumn("clues", features)
            .join(known_tags, ["place_key", "top_category_key"], "left")
            .selectExpr(
                "place_key", "id", "top_category_key", "clues", "known", role_sql
            )
        )
        self._learning = self._places.where("role IS NULL")

    def _votes(self) -> DataFrame:
        """Score each feature-tag pair. The top-category feature covers every tag in its category."""
        features = self._learning.selectExpr(
            "top_category_key", "explode(clues) AS clue", "known"
        )
        group_cols = ["top_category_key", "clue"]
        votes = (
            features.selectExpr(*group_cols, "explode(known) AS tag_key")
            .groupBy(*group_cols, "tag_key")
            .count()
            .join(
                features.groupBy(group_cols).agg(F.expr("count(*) AS n_seen")),
                group_cols,
            )
            .selectExpr(
                *group_cols,
                "tag_key",
                f"{_FEATURE_WEIGHT_SQL} * count / (n_seen + {_SMOOTHING_PLACES}) AS vote",
            )
        )
        default_votes = self._eligible.select(
            "top_category_key",
            value_features("top_category_key")[0],
            "tag_key",
            F.lit(0.0),
        )
        return votes.union(default_votes).selectExpr(
            "concat(top_category_key, '/', clue) AS context", "tag_key", "vote"
        )

    def suggestions(self, n: int = 3) -> DataFrame:
        """Return the top `n` tags per untagged or held-out place, flagging those it already has."""
        target_places = self._places.where("role IS NOT NULL")
        place_features = target_places.selectExpr(
            "*", "explode(clues) AS clue"
        ).selectExpr("place_key", "concat(top_category_key, '/', clue) AS context")
        scores = (
            measure_and_join(place_features, self._votes(), "context")
            .groupBy("place_key", "tag_key")
            .agg(F.expr("round(sum(vote), 9) AS score"))
        )
        return (
            top_n_per_group(
                scores,
                ["place_key"],
                [F.desc("score"), "tag_key"],
                n,
                rank="suggestion_no",
            )
            .join(target_places, "place_key")
            .selectExpr(
                "id",
                "suggestion_no",
                "role",
                "tag_key",
                "array_contains(known, tag_key) IS TRUE AS is_known",
            )
        )

    def report(self, suggestions: DataFrame, n: int = 3) -> DataFrame:
        """Return one row comparing holdout `recall` with a popularity baseline.

        The baseline suggests the `n` most frequent tags of each top category.
        """
        tag_exprs = ["top_category_key", "explode(known) AS tag_key"]
        tag_counts = (
            self._learning.selectExpr(*tag_exprs)
            .groupBy("top_category_key", "tag_key")
            .count()
        )
        top_tags = top_n_per_group(
            tag_counts, ["top_category_key"], [F.desc("count"), "tag_key"], n
        )
        return (
            self._places.where("role = 'held_out'")
            .selectExpr(*tag_exprs)
            .join(top_tags, ["top_category_key", "tag_key"], "left")
            .selectExpr("count(*) AS n_held_out", "count(count) AS n_common")
            .withColumn("n_found", suggestions.agg(F.count_if("is_known")).scalar())
            .selectExpr(
                "n_held_out",
                "try_divide(n_found, n_held_out) AS recall",
                "try_divide(n_common, n_held_out) AS baseline_recall",
            )
        )
