"""Materialise intermediate results in the cluster's shared folder, `spark.checkpoint.dir`.

DataFrames that are read more than once or used in a loop are written there as Parquet tables. This
survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeloom.session import configured
from placeloom.sources.files import FileSystemClient, TemporaryFolder
from placeloom.sources.tables import repartition_if_small, write_table

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder that is
    deleted when the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_application_scratch(context, f"file:{tempfile.gettempdir()}").path


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if set, otherwise a new path under the checkpoint folder."""
    return (
        output_folder
        or f"{get_checkpoint_folder(spark)}/placeloom-output-{uuid4().hex}"
    )


@cache
def _get_application_scratch(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent, "placeloom-scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder, deleted on exit with everything materialised in the scope."""
    scratch = TemporaryFolder(
        spark.sparkContext, get_checkpoint_folder(spark), "placeloom-scratch"
    )
    token = _scoped_scratch.set(scratch)
    try:
        yield scratch.path
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, in the `spark` session if one is given.

    The table lasts until the enclosing `scratch_scope` exits or, without one, the application ends.
    """
    source_session = rows.sparkSession
    scratch = _scoped_scratch.get() or _get_application_scratch(
        source_session.sparkContext, get_checkpoint_folder(source_session)
    )
    path = f"{scratch.path}/{uuid4().hex}"
    written_df = write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path) if spark else written_df


def materialise_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` and compute the given SQL aggregates over them in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialise(rows.observe(observation, *metrics)), observation.get


def repartition_for_reuse(df: DataFrame) -> DataFrame:
    """Apply `repartition_if_small` and materialise it, so repeated scans don't repeat the shuffle.

    A table with enough files to use more than half of the cores is returned unchanged.
    """
    context = df.sparkSession.sparkContext
    file_versions = FileSystemClient(context).versions_behind(
        df, most_files=context.defaultParallelism // 2
    )
    repartitioned_df = repartition_if_small(df) if file_versions else df
    return df if repartitioned_df is df else materialise(repartitioned_df)


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large DataFrame and delete it on exit. Tables materialised from it are kept."""
    spark = rows.sparkSession
    scratch = TemporaryFolder(
        spark.sparkContext, get_checkpoint_folder(spark), "placeloom-scratch"
    )
    try:
        yield write_table(rows, f"{scratch.path}/rows")
    finally:
        scratch.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files when it finishes.

    Spark otherwise keeps them until the driver runs garbage collection, so the disks would need to
    hold the shuffle files of every step of a job at once.
    """
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
