"""Run a streaming job over an input log.

Rows may arrive years late and must still be processed, so no watermark could ever close a window,
and Spark's state store would grow without bound. Jobs therefore keep their state in the store's
date-partitioned tables, and a micro-batch reads only the partitions that it affects. Each batch is
one commit that records the batch ID, so a batch that Spark replays after a restart is a no-op.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rateboard.jobs.upkeep import RETENTION_PERIOD, vacuum_segments
from rateboard.session import scratch_scope
from rateboard.sources.inputs import SCHEMAS
from rateboard.sources.store import COMPRESSION, Store, Transaction, WriteConflict

POLL_INTERVAL = "2 minutes"

# Maximum attempts per batch when a concurrent job, such as a cleanup, causes a write conflict.
MAX_COMMIT_ATTEMPTS = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's name, its input log's name, and the function applied to each batch."""

    name: str
    log: str
    apply: Callable[[Transaction, DataFrame], None]


def commit_batch(
    job: StreamJob, store: Store, batch_df: DataFrame, run: str, batch_id: int
) -> None:
    """Apply a micro-batch in a single commit, unless `run` has already committed it."""
    for retries_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
        try:
            with scratch_scope(), store.transaction() as txn:
                if txn.claim(run, batch_id):
                    job.apply(txn, batch_df)
            return
        except WriteConflict:
            if not retries_left:
                raise


def read_log_stream(
    spark: SparkSession, log_name: str, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `input_dir`, using the schema of the named log."""
    reader = spark.readStream.schema(SCHEMAS[log_name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def run_batches(
    job: StreamJob,
    store: Store,
    stream_df: DataFrame,
    trigger_interval: str | None,
    retention: timedelta,
    after_commit: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch and vacuums its replaced segments after `retention`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, which keeps runs distinct.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        commit_batch(job, store, batch_df, f"{job.name}:{query_id}", batch_id)
        if after_commit:
            after_commit()
        vacuum_segments(store, retention)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (store.root / f"checkpoints/{job.name}").address)
        .trigger(**trigger)
        .start()
    )


def start(
    job: StreamJob,
    store: Store,
    input_dir: str,
    trigger_interval: str | None = POLL_INTERVAL,
    max_files: int | None = None,
    retention: timedelta = RETENTION_PERIOD,
) -> StreamingQuery:
    """Start a job on the files that arrive in `input_dir`.

    With `trigger_interval=None`, the query stops once all available files are processed.
    """
    return run_batches(
        job,
        store,
        read_log_stream(store.spark, job.log, input_dir, max_files),
        trigger_interval,
        retention,
    )


def drain(
    job: StreamJob, store: Store, input_dir: str, max_files: int | None = None
) -> None:
    """Process all files that have arrived since the job's last run, then stop."""
    start(job, store, input_dir, None, max_files).awaitTermination()


def split_log(log_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a log into batches of roughly equal size, by consecutive ranges of its first column."""
    order_col = log_df.columns[0]
    quantiles = [i / num_batches for i in range(num_batches)]
    (quantile_values,) = log_df.agg(
        percentile_approx(order_col, quantiles, 100)
    ).first()
    boundaries = sorted(set(quantile_values[1:])) if quantile_values else []
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch_df = (
            log_df
            if lower_bound is None
            else log_df.filter(col(order_col) > lower_bound)
        )
        yield (
            batch_df
            if upper_bound is None
            else batch_df.filter(col(order_col) <= upper_bound)
        )


def replay(
    job: StreamJob, store: Store, log_df: DataFrame, num_batches: int = 3
) -> None:
    """Replay a stored log through a job in arrival order, stopping the query after each batch."""
    input_dir = (store.root / f"inbox/{job.name}").address
    for batch_df in split_log(log_df, num_batches):
        batch_df.write.mode("append").parquet(input_dir, compression=COMPRESSION)
        drain(job, store, input_dir)
