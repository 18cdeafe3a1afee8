"""Streaming jobs for incoming delivery rows: data quality metrics and alerts for saved areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.text import match_form
from placeloom.operators.joins import anti_join, prefilter_by_keys
from placeloom.operators.shape_join import join_prepared, prepare_areas
from placeloom.operators.validation import row_checks, with_rejection_reasons
from placeloom.session import run_concurrently
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise, materialise_with_metrics
from placeloom.streaming.sinks import StreamingTable

# IDs are stored sorted by hash bucket, so reads can skip the buckets they don't need.
_NUM_ID_BUCKETS = 1024
_ID_BUCKET_EXPR = f"int(pmod(xxhash64(id), {_NUM_ID_BUCKETS})) AS id_bucket"


class DeliveryQuality(StreamingTable):
    """Running counts of delivered and rejected rows per batch and country, with an `alarm` flag."""

    schema = (
        "batch_no int, country_code string, n_rows bigint, n_rejected bigint, n_missing bigint, "
        "n_too_long bigint, n_nameless_brand bigint, n_bad_point bigint, n_bad_footprint bigint, "
        "alarm boolean"
    )
    replaces = True
    output_mode = "complete"
    alarm_percent = 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason_counts = [
            f"count_if(find_in_set('{reason}', reasons) > 0) AS n_{reason}"
            for reason in row_checks()
        ]
        return (
            with_rejection_reasons(stream)
            .groupBy(
                "batch_no",
                F.coalesce(match_form("country_code"), F.lit("")).alias("country_code"),
            )
            .agg(
                *map(
                    F.expr,
                    [
                        "count(*) AS n_rows",
                        "count(reasons) AS n_rejected",
                        *reason_counts,
                    ],
                )
            )
            .withColumn(
                "alarm", F.expr(f"n_rejected * 100 > n_rows * {self.alarm_percent}")
            )
        )


class AreaAlerts(StreamingTable):
    """One alert per saved area and new place, emitted when a valid row first puts it in the area.

    A place is new if its ID is not in `places`. Areas and existing IDs are prepared once. Each
    micro-batch reads existing IDs and previous alerts only from the hash buckets of its own IDs.
    """

    schema = "area_id bigint, id string, first_batch int, id_bucket int"

    def __init__(
        self, spark: SparkSession, location: str, areas: DataFrame, places: DataFrame
    ):
        super().__init__(spark, location)
        place_ids = places.select(match_form("id").alias("id")).selectExpr(
            "id", _ID_BUCKET_EXPR
        )
        self._areas, self._stored = run_concurrently(
            spark,
            lambda: prepare_areas(repartition_if_small(areas)),
            lambda: materialise(place_ids.orderBy("id_bucket")),
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        return df.orderBy("id_bucket", "id", "area_id")

    def output(self, batch_df: DataFrame) -> DataFrame:
        footprints, metrics = materialise_with_metrics(
            with_rejection_reasons(batch_df)
            .where("reasons IS NULL")
            .groupBy(match_form("id").alias("id"), F.expr("polygon_wkt AS footprint"))
            .agg(F.expr("min(batch_no) AS batch_no"))
            .selectExpr("*", _ID_BUCKET_EXPR),
            buckets="concat_ws(',', collect_set(string(id_bucket)))",
        )
        bucket_filter = _build_pushdown_filter(
            "id_bucket", metrics["buckets"].split(",") if metrics["buckets"] else []
        )
        existing_ids, existing_alerts = (
            prefilter_by_keys(df.where(bucket_filter), footprints.select("id"))
            for df in (self._stored, self.read())
        )
        new_places = materialise(anti_join(footprints, existing_ids, "id"))
        matches = (
            join_prepared(self._areas, repartition_if_small(new_places))
            .groupBy("area_id", "id", "id_bucket")
            .agg(F.expr("min(batch_no) AS first_batch"))
        )
        return anti_join(matches, existing_alerts, ["area_id", "id"])


def _build_pushdown_filter(column: str, values: list[str]) -> str:
    """Build an OR of equality predicates, as a long IN list is pushed down only as a min/max range."""
    if len(values) <= 1:
        return f"{column} = {values[0]}" if values else "false"
    return f"({_build_pushdown_filter(column, values[::2])} OR {_build_pushdown_filter(column, values[1::2])})"
