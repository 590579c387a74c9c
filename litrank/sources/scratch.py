"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A result that several plans read is written once as Parquet. Unlike a cache this survives the loss
of executors and cuts the lineage. It also helps joins: the planner learns the table's size, so it
broadcasts the table only when it is small; and Spark can split a hot key of the other side, which it
doesn't do against an aggregate on the same key.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from litrank.session import run_concurrently, session_setting
from litrank.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Write options for large tables. Spark's default codec compresses natural-language text poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Write options for rows of 1 MB or more, since Spark may read a whole row group at once.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="litrank-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing `scratch_scope` exits."""
    folder = _current_scope.get() or _get_application_folder(
        spark, shared_folder(spark)
    )
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, as long-running streams require.

    Nothing computed inside the block, including a corpus's cached tables, can be read afterwards.
    """
    folder = TemporaryFolder(Location(spark, shared_folder(spark)), "litrank")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` that also deletes each step's shuffle files as soon as the step finishes."""
    with scratch_scope(spark), session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation and keep only its materialized result.

    Each step's shuffle files are deleted once its table is written, and the intermediate tables are deleted
    at the end. Peak shuffle disk usage is therefore that of the largest shuffle, not the sum of all of them.
    """
    path = scratch_path(spark, "table")
    with working_space(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, parent), "litrank")
