"""Spark session helpers and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martkit.sources.files import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_SLICE = "spark.martkit.rowsPerSlice"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark otherwise reports average block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A full build far exceeds the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoints: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[CheckpointScope | None] = ContextVar("scratch", default=None)


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. Job results don't depend on it."""
    builder = SparkSession.builder.appName("martkit").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target`, defaulting to a unique path under the shared folder."""
    return target or f"{get_shared_folder(spark)}/martkit-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder so that it survives executor loss.

    Writing Parquet gives downstream plans accurate size statistics. `DataFrame.checkpoint` would propagate the
    original estimate, which every join inflates. The files are deleted by `release_checkpoint`, when the
    enclosing `scratch_scope` exits, or otherwise at application exit.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "martkit-scratch-")
    if scope := _scope.get():
        scope.folders.append(folder)
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    checkpointed_df = spark.read.schema(df.schema).parquet(folder.path)
    _checkpoints[checkpointed_df] = folder
    return checkpointed_df


def release_checkpoint(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `checkpoint`. No-op for any other DataFrame."""
    if folder := _checkpoints.pop(df, None):
        folder.remove()


class CheckpointScope:
    """Tracks the checkpoints created by one thread within a `scratch_scope`."""

    def __init__(self, outer: CheckpointScope | None) -> None:
        self.folders: list[ManagedFolder] = []
        self._outer = outer

    def keep(self, checkpointed_df: DataFrame) -> DataFrame:
        """Exclude a checkpoint from this scope's cleanup and transfer it to the outer scope, if any."""
        self.folders.remove(_checkpoints[checkpointed_df])
        if self._outer:
            self._outer.folders.append(_checkpoints[checkpointed_df])
        return checkpointed_df


@contextmanager
def scratch_scope() -> Iterator[CheckpointScope]:
    """Delete this block's checkpoints on exit so that they don't accumulate across batches and iterations."""
    scope = CheckpointScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.remove()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_FILE_CLEANUP)
    spark.conf.set(SHUFFLE_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_FILE_CLEANUP, previous_value)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def cap_shuffle_partitions(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Return a session with at most `max_partitions` shuffle partitions, cloning `spark` if it exceeds that."""
    if get_shuffle_partitions(spark) <= max_partitions:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(SHUFFLE_PARTITIONS, max_partitions)
    return cloned_session


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count up to which a key is not worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE, "250000"))


def in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int,
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
