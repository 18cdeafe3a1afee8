"""Small-file operations on any file system that Spark supports."""

from __future__ import annotations

import math
from typing import NamedTuple
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame


class FileVersion(NamedTuple):
    uri: str
    n_bytes: int
    modified_at: int


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


class FileSystemClient:
    """Wrapper around the Hadoop FileSystem API for directory listings and small commit files."""

    def __init__(self, sc: SparkContext):
        self._jvm = sc._jvm
        self._configuration = sc._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is valid from any working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def files_under(self, folder: str) -> list[str]:
        """Recursively list full file paths in sorted order, skipping those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        file_paths = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if not path.getName().startswith(("_", ".")):
                full_path = path.toString()
                file_paths += (
                    self.files_under(full_path) if status.isDirectory() else [full_path]
                )
        return sorted(file_paths)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def versions_behind(
        self, df: DataFrame, most_files: int
    ) -> frozenset[FileVersion] | None:
        """Return the versions of a DataFrame's input files, or None if there are over `most_files`.

        The file list stays in the JVM, since a large table has hundreds of thousands of files.
        """
        uris = df._jdf.inputFiles()
        if len(uris) > most_files:
            return None
        return frozenset(self._version(uri) for uri in uris)

    def _version(self, uri: str) -> FileVersion:
        fs, hadoop_path = self._locate(getattr(self._jvm, "java.net.URI")(uri))
        status = fs.getFileStatus(hadoop_path)
        return FileVersion(uri, status.getLen(), status.getModificationTime())

    def bytes_behind(self, df: DataFrame, most_files: int) -> float:
        """Return the total size of the input files, or infinity if there are none or too many."""
        files = self.versions_behind(df, most_files)
        return sum(file.n_bytes for file in files) if files else math.inf

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path.toString(), path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a newly written file or folder to its final path. Fails if that already exists."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)


class TemporaryFolder(FileSystemClient):
    """A temporary folder under `parent`, deleted when `remove` is called or the application exits."""

    def __init__(self, sc: SparkContext, parent: str, prefix: str):
        super().__init__(sc)
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._system, self._made = self._locate(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._made)
        self._system.delete(self._made, True)
