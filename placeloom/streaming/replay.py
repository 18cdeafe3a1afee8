"""Replay an archived table through a stream, to backfill its output or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeloom.sources.files import FileSystemClient
from placeloom.streaming.sinks import StreamingTable, create_file_stream_reader


def replay(
    archive: DataFrame,
    arrival: str,
    deliver: Callable[[DataFrame, int], None],
    start: Callable[[], StreamingQuery],
    waves: int = 2,
) -> None:
    """Replay the archive in up to `waves` chunks, ordered by the integer expression `arrival`.

    The stream is started for each chunk and stops once it has caught up, so every chunk after the
    first restarts from the checkpoint. `deliver(df, chunk_no)` must be idempotent, skipping data
    that an earlier run delivered, so that replaying the same archive again is a no-op.
    """
    min_arrival, max_arrival = (
        archive.selectExpr(f"min({arrival})", f"max({arrival})").fillna(0).first()
    )
    step = (max_arrival - min_arrival) // waves + 1
    for chunk_no, lower_bound in enumerate(range(min_arrival, max_arrival + 1, step)):
        deliver(
            archive.where(F.expr(arrival).between(lower_bound, lower_bound + step - 1)),
            chunk_no,
        )
        start().awaitTermination()


def replay_into_table(
    table: StreamingTable, archive: DataFrame, arrival: str, waves: int = 2
) -> DataFrame:
    """Replay the archive into `table` through a Parquet inbox folder and return the table's rows."""
    fs = FileSystemClient(table.spark.sparkContext)
    inbox = f"{table.location}/inbox"

    def write_chunk(df: DataFrame, chunk_no: int) -> None:
        if not fs.exists(folder := f"{inbox}/wave-{chunk_no}"):
            df.write.parquet(staging_folder := f"{inbox}-drafts/{uuid4().hex}")
            fs.publish(staging_folder, folder)

    def start_query() -> StreamingQuery:
        return table.start(
            create_file_stream_reader(table.spark).schema(archive.schema).parquet(inbox)
        )

    replay(archive, arrival, write_chunk, start_query, waves)
    return table.read()
