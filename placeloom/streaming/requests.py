"""Streaming jobs for incoming search requests: responses, hourly traffic and caller sessions.

Requests are delivered at least once and can be days late, but must not be dropped or counted twice.
These streams therefore keep every request ID in the RocksDB state store and set no watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.operators.requests import parse_requests, with_status
from placeloom.plans.responses import PARTS_SCHEMA, respond_in_parts
from placeloom.sources.workspace import materialise_with_metrics
from placeloom.streaming.sinks import StreamingTable

_MICROS_PER_MINUTE = 60_000_000
_REQUEST_MICROS_EXPR = "unix_micros(coalesce(sent_at, received_at))"


def _floor_to_interval(micros: str, minutes: int) -> str:
    return f"{micros} - pmod({micros}, {minutes * _MICROS_PER_MINUTE})"


class RequestTable(StreamingTable):
    """A streaming table that deduplicates its input by `request_id`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])


class SearchResponses(RequestTable):
    """The response to each request, split into parts and computed against a static catalog."""

    schema = PARTS_SCHEMA

    def __init__(self, spark: SparkSession, location: str, catalog: Catalog):
        super().__init__(spark, location)
        self.catalog = catalog

    def output(self, batch_df: DataFrame) -> DataFrame:
        return respond_in_parts(batch_df, self.catalog)


class HourlyTraffic(RequestTable):
    """Counts of total, empty and late requests per UTC hour and status."""

    schema = "hour_start timestamp, status string, n_requests bigint, n_empty bigint, n_late bigint"
    replaces = True
    late_minutes = 10

    def __init__(self, spark: SparkSession, location: str, catalog: Catalog):
        super().__init__(spark, location)
        self.catalog = catalog

    def output(self, batch_df: DataFrame) -> DataFrame:
        delay_expr = f"unix_micros(received_at) - {_REQUEST_MICROS_EXPR}"
        validated_df = with_status(
            parse_requests(batch_df), self.catalog.cities, self.catalog.categories
        )
        new_counts = validated_df.selectExpr(
            f"timestamp_micros({_floor_to_interval(_REQUEST_MICROS_EXPR, 60)}) AS hour_start",
            "status",
            "1L AS n_requests",
            "bigint(form = 'empty') AS n_empty",
            f"bigint({delay_expr} > {self.late_minutes * _MICROS_PER_MINUTE}) AS n_late",
        )
        totals = [
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_requests", "n_empty", "n_late")
        ]
        return (
            new_counts.unionByName(self.read())
            .groupBy("hour_start", "status")
            .agg(*totals)
        )


class CallerSessions(RequestTable):
    """Request sessions per caller, split at inactivity gaps longer than `gap_minutes`.

    Requests are pre-aggregated into time slots of that length, since a caller's requests in one
    slot always share a session. This limits even a busy caller to a few dozen rows a day. Only
    changed sessions are appended. A session that a late request extends or merges is contained in
    the session that supersedes it, which is how `read` filters it out. Each micro-batch reads only
    the sessions within `gap_minutes` of its own time range.
    """

    schema = (
        "caller_id bigint, started_at timestamp, ended_at timestamp, n_requests bigint"
    )
    gap_minutes = 30

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.where("caller_id IS NOT NULL").drop("body"))

    def arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("ended_at")

    def read(self, overlap_filter: str = "true") -> DataFrame:
        """Read the current sessions. `overlap_filter` must be a SQL test for time range overlap."""
        sessions = (
            super()
            .read()
            .where(overlap_filter)
            .withColumn("reached", _max_previous_end())
        )
        return sessions.where("reached IS NULL OR ended_at > reached").drop("reached")

    def output(self, batch_df: DataFrame) -> DataFrame:
        slot = F.expr(
            f"{_floor_to_interval(_REQUEST_MICROS_EXPR, self.gap_minutes)} AS slot"
        )
        slots, time_range = materialise_with_metrics(
            batch_df.groupBy("caller_id", slot).agg(
                F.expr(f"timestamp_micros(min({_REQUEST_MICROS_EXPR})) AS started_at"),
                F.expr(f"timestamp_micros(max({_REQUEST_MICROS_EXPR})) AS ended_at"),
                F.expr("count(*) AS n_requests"),
            ),
            first="coalesce(unix_micros(min(started_at)), 0L)",
            last="coalesce(unix_micros(max(ended_at)), 0L)",
        )
        gap_micros = self.gap_minutes * _MICROS_PER_MINUTE
        nearby_sessions = self.read(
            f"ended_at >= timestamp_micros({time_range['first'] - gap_micros})"
            f" AND started_at <= timestamp_micros({time_range['last'] + gap_micros})"
        )
        existing_sessions = nearby_sessions.join(slots, "caller_id", "left_semi")
        is_new_session = (
            f"unix_micros(started_at) - unix_micros(reached) > {gap_micros}"
        )
        return (
            slots.unionByName(existing_sessions, allowMissingColumns=True)
            .withColumn("reached", _max_previous_end())
            .withColumn(
                "session",
                F.count_if(F.expr(is_new_session)).over(_caller_time_window()),
            )
            .groupBy("caller_id", "session")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(n_requests) AS n_requests"),
                F.expr("count(slot) AS n_new_slots"),
            )
            .where("n_new_slots > 0")
            .drop("session", "n_new_slots")
        )


def _caller_time_window():
    return Window.partitionBy("caller_id").orderBy(
        "started_at", F.desc("ended_at"), F.desc("n_requests")
    )


def _max_previous_end() -> Column:
    return F.max("ended_at").over(
        _caller_time_window().rowsBetween(Window.unboundedPreceding, -1)
    )
