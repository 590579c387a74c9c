"""SparkSession setup for the CLI, and session utilities."""

from __future__ import annotations

import contextvars
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

CANCEL_INTERVAL_SECONDS = 0.2

# Maximum size of an Arrow batch sent to Python. With the 64 MB default, several copies are held off-heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Streaming queries keep state for every request and link they have seen, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A search has many small stages. These two settings reduce the overhead between them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and partition count are left to `spark-submit`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("litrank").config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_size: float | None, size_per_task: int
) -> int:
    """Return the task count for a target size per task, at least the shuffle partition count to keep parallelism."""
    return max(
        get_shuffle_partitions(spark), math.ceil((total_size or 0) / size_per_task)
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting within a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a session-wide Arrow batch size limit unless one is already configured, and return `df` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one created from an empty list."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave executors idle.

    If one action fails, the remaining Spark jobs are cancelled and its exception is re-raised.
    """
    job_tag = uuid.uuid4().hex

    def run_with_tag(action: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each thread gets its own copy of the caller's Spark local properties and scratch scope.
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(run_with_tag),
                action,
            )
            for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while wait(futures, timeout=CANCEL_INTERVAL_SECONDS).not_done:
                spark.sparkContext.cancelJobsWithTag(job_tag)
    return [future.result() for future in futures]
