"""Streaming import of CSV deliveries that arrive file by file in an inbox folder."""

from __future__ import annotations

import json
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeloom.plans.importing import import_deliveries
from placeloom.sources.catalog_store import CatalogStore
from placeloom.sources.csv_files import read_deliveries, restore_files
from placeloom.sources.files import FileSystemClient
from placeloom.streaming.sinks import start_foreach_batch, create_file_stream_reader

# Suppliers write this marker file to a delivery's folder after all of its data files.
COMPLETION_MARKER = "COMPLETE"

_SOURCE_NAME = "inbox"
_PARTITION_PREFIX = "batch_no="
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_inbox_import(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that imports the `batch_no=<n>` CSV folders in `inbox` into a catalog.

    A delivery is imported once it and all earlier pending deliveries have a `COMPLETE` marker.
    Each batch is committed exactly once, even across restarts. Files that arrive after their
    delivery was picked up are not imported, but are reported in the catalog's `notices` table.
    """
    inbox = FileSystemClient(spark.sparkContext).qualified(inbox)

    def process_batch(new_files: DataFrame, epoch_id: int) -> None:
        store = CatalogStore(spark, location)
        _report_late_files(new_files, store, epoch_id)
        _import_complete_deliveries(inbox, store)

    file_stream = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(inbox)
        .select("path")
    )
    return start_foreach_batch(file_stream, location, process_batch, every)


def restore_to_inbox(lines: DataFrame, inbox: str) -> None:
    """Atomically restore each batch of archived CSV lines to the inbox, skipping existing ones."""
    fs = FileSystemClient(lines.sparkSession.sparkContext)
    staging_folder = f"{inbox}-drafts/{uuid4().hex}"
    restore_files(lines, staging_folder)
    fs.make_folder(inbox)
    for name in _list_batch_folders(fs, staging_folder).values():
        if not fs.exists(f"{inbox}/{name}"):
            fs.publish_text(f"{staging_folder}/{name}/{COMPLETION_MARKER}", "")
            fs.publish(f"{staging_folder}/{name}", f"{inbox}/{name}")


def _list_batch_folders(fs: FileSystemClient, parent: str) -> dict[int, str]:
    names = (name for name in fs.names_in(parent) if name.startswith(_PARTITION_PREFIX))
    return dict(
        sorted((int(name.removeprefix(_PARTITION_PREFIX)), name) for name in names)
    )


def _manifest_path(store: CatalogStore, batch_no: int) -> str:
    """Return the path of a delivery's manifest, written before import so retries use the same files."""
    return f"{store.location}/receipts/{batch_no}.json"


def _import_complete_deliveries(inbox: str, store: CatalogStore) -> None:
    fs, paths = store.files, []
    folders = {
        n: f"{inbox}/{name}" for n, name in _list_batch_folders(fs, inbox).items()
    }
    pending_batches = (n for n in folders if not store.has_completed(_SOURCE_NAME, n))
    ready_batches = list(
        takewhile(
            lambda n: fs.exists(f"{folders[n]}/{COMPLETION_MARKER}"), pending_batches
        )
    )
    for batch_no in ready_batches:
        manifest = _manifest_path(store, batch_no)
        if not fs.exists(manifest):
            fs.publish_text(manifest, json.dumps(fs.files_under(folders[batch_no])))
        paths += [
            p
            for p in json.loads(fs.read_text(manifest))
            if not p.endswith(f"/{COMPLETION_MARKER}")
        ]
    if paths:
        import_deliveries(
            read_deliveries(store.spark, inbox, paths), store, _SOURCE_NAME
        )
    for batch_no in ready_batches:
        if not store.has_completed(_SOURCE_NAME, batch_no):
            store.commit(completes=(_SOURCE_NAME, batch_no))


def _report_late_files(
    new_files: DataFrame, store: CatalogStore, epoch_id: int
) -> None:
    if store.has_completed("late-files", epoch_id):
        return
    batch_no_col = F.regexp_extract(
        "path", f".*/{_PARTITION_PREFIX}(-?[0-9]+)/", 1
    ).try_cast("int")
    notice_rows = []
    for batch_no, paths in (
        new_files.groupBy(batch_no_col).agg(F.collect_list("path")).collect()
    ):
        if store.files.exists(manifest := _manifest_path(store, batch_no)):
            late_paths = set(paths) - set(json.loads(store.files.read_text(manifest)))
            notice_rows += [
                (batch_no, "late_file", path, None, None) for path in late_paths
            ]
    if notice_rows:
        notices = store.spark.createDataFrame(
            notice_rows, store.schemas["notices"]
        ).coalesce(1)
        store.commit(
            {"notices": store.stage("notices", notices)},
            completes=("late-files", epoch_id),
        )
