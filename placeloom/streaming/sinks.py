"""Exactly-once streaming sinks backed by a `TableStore`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from placeloom.session import STREAM_SETTINGS, configured
from placeloom.sources.table_store import TableStore
from placeloom.sources.workspace import materialise, scratch_scope


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that finds files recursively, regardless of modification time.

    By default, Spark ignores files that are more than a week older than the newest file.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="3650000d")


def start_foreach_batch(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that checkpoints under `location` and calls `process_batch(batch_df, epoch_id)`.

    The query processes all available data and stops, unless a `trigger_interval` such as
    '1 minute' is given. Each micro-batch is materialised and read back in the stream's original
    session, so it can be scanned repeatedly and benefits from adaptive query execution, which is
    disabled inside a stateful stream.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialise(batch_df, spark), epoch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with configured(spark, STREAM_SETTINGS):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{location}/progress")
            .foreachBatch(handle_batch)
            .trigger(**trigger)
            .start()
        )


class StreamingTable:
    """Base class for a table maintained by a streaming query.

    Subclasses define the transformations and whether output is appended or replaces the table.
    The output and epoch ID are committed atomically, so a micro-batch that is replayed after a
    restart is written only once. Only one stream at a time may write to a location.
    """

    schema: str
    replaces = False
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the stateful streaming transformations."""
        return stream

    def output(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write for a prepared micro-batch; `read` gives the pre-batch table."""
        return batch_df

    def arranged(self, df: DataFrame) -> DataFrame:
        """Sort rows before writing, so later micro-batches benefit from data skipping."""
        return df

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._open().read("rows")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint; see `start_foreach_batch`."""
        return start_foreach_batch(
            self.prepare(stream),
            self.location,
            self.write,
            trigger_interval,
            self.output_mode,
        )

    def write(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Commit the output for a micro-batch, unless its epoch is already committed."""
        store = self._open()
        if not store.has_completed("stream", epoch_id):
            staged = {"rows": store.stage("rows", self.arranged(self.output(batch_df)))}
            commit_kwargs = {"replace" if self.replaces else "append": staged}
            store.commit(**commit_kwargs, completes=("stream", epoch_id))

    def compact(self) -> None:
        """Compact the output of all micro-batches into one folder. The stream must be stopped."""
        store = self._open()
        store.commit(replace={"rows": store.stage("rows", self.arranged(self.read()))})

    def _open(self) -> TableStore:
        return TableStore(self.spark, self.location, {"rows": self.schema})
