"""Spark session utilities and shared storage for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rateboard.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_FILE_WRITERS = 32

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of each expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache a full micro-batch's generated code for reuse by the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_scratch_in_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_in_scope")


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `overrides` applied on top of the default configuration."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("rateboard").config(map=config).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, accessible to all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rateboard-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    This truncates lineage, freezes nondeterministic values, and gives the optimizer accurate size
    statistics. The files survive executor loss and are deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, _get_shared_folder(spark))
    _scratch_in_scope.get([]).append(folder)
    rows.write.parquet(folder.address, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder.address)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that `materialize` wrote in this block, as streaming jobs require.

    Yields a function that materializes a DataFrame in the outer scope, so it outlives the block.
    """
    folders: list[ScratchFolder] = []
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    token = _scratch_in_scope.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_in_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Intended for long pipelines whose steps each write their result and so never reuse a shuffle.
    When blocks overlap, only the one that changed the setting restores it.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    if previous_value == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers to avoid sorting and spilling in partitioned writes.

    An existing session value is preserved. The setting is never reverted, as that would
    break a write that another thread has already planned without a sort.
    """
    if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(
    spark: SparkSession, max_workers: int | None = None
) -> Iterator[Callable[..., None]]:
    """Yield `submit(action, *args)`, which runs independent Spark actions concurrently.

    On exit, waits for all actions to finish and raises the first error in submission order.
    """
    futures = []
    with ThreadPoolExecutor(max_workers) as pool:

        def submit(action: Callable[..., object], *args: object) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
    for future in futures:
        future.result()
