"""Machine learning jobs on the catalog. Jobs with a holdout set write an accuracy `report`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.catalog import Catalog
from placeloom.models.categories import predict_categories, prediction_report
from placeloom.models.conflation import Conflation
from placeloom.models.segments import segment_cities
from placeloom.models.tags import TagModel
from placeloom.operators.validation import with_rejection_reasons
from placeloom.sources.tables import read_table, write_table
from placeloom.sources.workspace import resolve_output_folder


def category_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a top category for uncategorized places, which searches cannot otherwise find."""
    folder = resolve_output_folder(spark, output_dir)
    catalog = Catalog.from_folder(spark, data_dir)
    predictions = write_table(predict_categories(catalog), f"{folder}/predictions")
    write_table(prediction_report(predictions, catalog), f"{folder}/report")
    return predictions


def tag_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest three tags for each untagged place."""
    folder = resolve_output_folder(spark, output_dir)
    model = TagModel(Catalog.from_folder(spark, data_dir))
    suggestions = write_table(model.suggestions(), f"{folder}/suggestions")
    write_table(model.report(suggestions), f"{folder}/report")
    return suggestions


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments by their category mix."""
    return segment_cities(Catalog.from_folder(spark, data_dir))


def listing_conflation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match new ids in the feed to existing places, and return the golden record for each."""
    folder = resolve_output_folder(spark, output_dir)
    catalog = Catalog.from_folder(spark, data_dir)
    model = Conflation.of_feed(read_table(spark, data_dir, "place_feed"), catalog)
    write_table(model.report(), f"{folder}/report")
    return write_table(
        model.merged("NOT is_stored").drop("record_key"), f"{folder}/records"
    )


def partner_conflation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match a partner's valid listings to existing places, using reviews as training labels."""
    folder = resolve_output_folder(spark, output_dir)
    validated = with_rejection_reasons(read_table(spark, data_dir, "partner_listings"))
    write_table(validated.where("reasons IS NOT NULL"), f"{folder}/quarantine")
    model = Conflation(
        validated.where("reasons IS NULL").withColumnRenamed(
            "listing_key", "record_key"
        ),
        read_table(spark, data_dir, "listing_reviews").toDF("record_key", "place_key"),
        Catalog.from_folder(spark, data_dir),
        threshold=0.5,
    )
    write_table(model.report(), f"{folder}/report")
    records = model.merged().withColumnRenamed("record_key", "listing_key")
    return write_table(records, f"{folder}/records")
