"""A group of Parquet tables with atomic multi-table commits.

Rows are always staged in a new folder, which is invisible to readers until a *commit*, one small
JSON file, references it. A job that fails midway therefore needs no rollback. A commit can record
the source and batch ID it completes, so a restarted job can skip batches it already processed.
Only one writer at a time is supported; a concurrent writer fails on commit. Files are never
overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from copy import copy
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from placeloom.sources.files import FileSystemClient
from placeloom.sources.tables import write_table


class TableStore:
    """A snapshot of the tables under `location`, taken on open and advanced by its own commits."""

    def __init__(self, spark: SparkSession, location: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.schemas = schemas
        self.files = FileSystemClient(spark.sparkContext)
        self.location = self.files.qualified(location)
        self.version = self._latest_version()
        self._state = self._state_of(self.version)

    def as_of(self, version: int, location: str | None = None) -> Self:
        """Return a snapshot at an earlier version. New writes go to `location`, if given."""
        snapshot = copy(self)
        snapshot.version, snapshot._state = version, self._state_of(version)
        snapshot.location = location or self.location
        return snapshot

    def _state_of(self, version: int) -> dict[str, Any]:
        if not version:
            return {"completed": {}, "folders": {}}
        return json.loads(self.files.read_text(self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def completed(self, source: str) -> list[list[int]]:
        """Return the committed batch IDs of a source as inclusive `[first, last]` ranges."""
        return [list(id_range) for id_range in self._state["completed"].get(source, [])]

    def has_completed(self, source: str, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.completed(source))

    @property
    def note(self) -> Mapping[str, Any]:
        """User metadata recorded with the last commit."""
        return self._state.get("note", {})

    def folders(self, table: str) -> list[str]:
        return list(self._state["folders"].get(table, []))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table's committed rows, or return an empty DataFrame if there are none."""
        return self._read(self.folders(table), schema or self.schemas[table])

    def read_since(self, table: str, snapshot: TableStore) -> DataFrame:
        """Read the folders added to a table since an earlier `snapshot`."""
        previous_folders = set(snapshot.folders(table))
        added_folders = [
            folder for folder in self.folders(table) if folder not in previous_folders
        ]
        return self._read(added_folders, self.schemas[table])

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def new_folder(self, table: str) -> str:
        return f"{self.location}/{table}/{uuid4().hex}"

    def stage(self, table: str, df: DataFrame) -> str:
        """Write a DataFrame to a new folder for a later commit and return the folder path."""
        folder = self.new_folder(table)
        write_table(df, folder)
        return folder

    def read_staged(self, table: str, folder: str) -> DataFrame:
        """Read a folder written by `stage`, so the writer can use it before committing."""
        return self.spark.read.schema(self.schemas[table]).parquet(folder)

    def commit(
        self,
        append: Mapping[str, str] | None = None,
        replace: Mapping[str, str | list[str] | None] | None = None,
        completes: tuple[str, int] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged folders, appending to or replacing each table's contents."""
        folders = dict(self._state["folders"])
        for table, folder in (replace or {}).items():
            folders[table] = [folder] if isinstance(folder, str) else list(folder or [])
        for table, folder in (append or {}).items():
            folders[table] = [*folders.get(table, []), folder]
        completed = dict(self._state["completed"])
        if completes:
            source, batch_id = completes
            id_ranges = completed[source] = self.completed(source)
            if id_ranges and id_ranges[-1][1] == batch_id - 1:
                id_ranges[-1][1] = batch_id
            else:
                id_ranges.append([batch_id, batch_id])
        state = {
            "schemas": dict(self.schemas),
            "completed": completed,
            "folders": folders,
        }
        state["note"] = dict(note or {})
        self.files.publish_text(
            self._commit_path(self.version + 1), json.dumps(state, indent=1)
        )
        self.version, self._state = self.version + 1, state
