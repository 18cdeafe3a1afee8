"""Backfill jobs that replay an archived table through a stream, restarting it partway through.

The jobs are idempotent: a rerun with the same `output_dir` processes only the remaining input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.catalog import Catalog
from placeloom.operators.views import catalog_listing
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.tables import read_table
from placeloom.sources.workspace import resolve_output_folder
from placeloom.streaming.deliveries import AreaAlerts, DeliveryQuality
from placeloom.streaming.inbox import restore_to_inbox, start_inbox_import
from placeloom.streaming.replay import replay, replay_into_table
from placeloom.streaming.requests import (
    SearchResponses,
    HourlyTraffic,
    RequestTable,
    CallerSessions,
)


def _replay_requests(table: RequestTable, data_dir: str) -> DataFrame:
    request_log = read_table(table.spark, data_dir, "search_requests")
    return replay_into_table(table, request_log, arrival="unix_seconds(received_at)")


def streaming_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived CSV deliveries into a watched folder and return the catalog listing."""
    location = resolve_output_folder(spark, output_dir)
    inbox = f"{location}/inbox"
    CatalogStore(spark, location).start_from(data_dir)
    replay(
        read_table(spark, data_dir, "place_csv_lines"),
        arrival="batch_no",
        deliver=lambda lines, _: restore_to_inbox(lines, inbox),
        start=lambda: start_inbox_import(spark, inbox, location),
    )
    return catalog_listing(CatalogStore(spark, location).catalog())


def streaming_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each incoming request's response parts exactly once, and return its outcome."""
    responses = SearchResponses(
        spark,
        resolve_output_folder(spark, output_dir),
        Catalog.from_folder(spark, data_dir),
    )
    response_parts = _replay_requests(responses, data_dir)
    return response_parts.where("from_id <=> first_id").drop("from_id", "response_part")


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of request counts by hour and outcome."""
    traffic = HourlyTraffic(
        spark,
        resolve_output_folder(spark, output_dir),
        Catalog.from_folder(spark, data_dir),
    )
    return _replay_requests(traffic, data_dir)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of search sessions per caller."""
    return _replay_requests(
        CallerSessions(spark, resolve_output_folder(spark, output_dir)), data_dir
    )


def stream_area_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert whenever a new place is delivered within a saved area."""
    areas = read_table(spark, data_dir, "search_areas")
    places = read_table(spark, data_dir, "places")
    alerts = AreaAlerts(spark, resolve_output_folder(spark, output_dir), areas, places)
    feed = read_table(spark, data_dir, "place_feed")
    return replay_into_table(alerts, feed, arrival="batch_no").drop("id_bucket")


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of failure counts for each validation check, by batch and country."""
    quality = DeliveryQuality(spark, resolve_output_folder(spark, output_dir))
    return replay_into_table(
        quality, read_table(spark, data_dir, "place_feed"), arrival="batch_no"
    )
