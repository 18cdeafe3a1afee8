"""Predict top categories with naive Bayes over a place's name, brand and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.text import is_not_blank
from placeloom.models.clues import IS_HELD_OUT, name_features, value_features
from placeloom.operators.joins import measure_and_join
from placeloom.operators.views import with_category
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise

_BIAS_FEATURE = "any"
_SMOOTHING = 0.5


def predict_categories(catalog: Catalog) -> DataFrame:
    """Return `predicted` and `confidence` for named places that are unlabelled or held out.

    The model is a table of counts per feature and category, so the vocabulary can be any size.
    Each feature's counts are smoothed towards the category prior. Expressed as a ratio to that
    prior, an unseen feature-category pair contributes nothing, which keeps the join sparse.
    """
    role_sql = f"CASE WHEN top_category IS NULL THEN 'unlabelled' WHEN {IS_HELD_OUT} THEN 'held_out' END"
    features = F.concat(
        F.lit([_BIAS_FEATURE]),
        name_features(),
        value_features("brand_key", "operation_hours"),
    )
    places = (
        with_category(repartition_if_small(catalog.places), catalog.categories, "left")
        .where(is_not_blank("location_name"))
        .withColumns(
            {
                "role": F.expr(role_sql),
                "actual": F.col("top_category"),
                "clues": features,
            }
        )
    )
    feature_counts = materialise(
        places.where("role IS NULL")
        .selectExpr("explode(clues) AS clue", "actual AS predicted")
        .groupBy("clue", "predicted")
        .count()
    )
    class_counts = feature_counts.where(f"clue = '{_BIAS_FEATURE}'")
    priors = class_counts.select(
        "predicted",
        (F.col("count") / class_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    weight_sql = f"IF(clue = '{_BIAS_FEATURE}', ln(prior), ln(1 + count / ({_SMOOTHING}D * prior)))"
    model = feature_counts.join(priors, "predicted").selectExpr(
        "clue", "predicted", f"{weight_sql} AS evidence"
    )

    scoring_df = places.where("role IS NOT NULL")
    place_window = Window.partitionBy("place_key")
    predictions = (
        measure_and_join(
            scoring_df.selectExpr("place_key", "explode(clues) AS clue"), model, "clue"
        )
        .groupBy("place_key", "predicted")
        .agg(F.expr("round(sum(evidence), 9) AS score"))
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(place_window)))
        .groupBy("place_key")
        .agg(
            F.expr("min(predicted) FILTER (WHERE odds = 1) AS predicted"),
            F.expr("1 / sum(odds) AS confidence"),
        )
    )
    return scoring_df.join(predictions, "place_key", "left").select(
        "id", "role", "actual", "predicted", "confidence"
    )


def prediction_report(predictions: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row comparing held-out `accuracy` with the majority-class baseline."""
    majority_class = (
        with_category(catalog.places, catalog.categories)
        .where(is_not_blank("location_name") & ~F.expr(IS_HELD_OUT))
        .agg(F.mode("top_category", deterministic=True))
    )
    return (
        predictions.where("role = 'held_out'")
        .withColumn("commonest", majority_class.scalar())
        .selectExpr(
            "count(*) AS n_held_out",
            "avg(int(predicted = actual)) AS accuracy",
            "avg(int(commonest = actual)) AS baseline_accuracy",
        )
    )
