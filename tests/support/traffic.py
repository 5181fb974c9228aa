"""Helpers for measuring a job's shuffle volume."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext, suppress
from pathlib import Path
from time import sleep
from unittest.mock import patch

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, timestamp_seconds, unix_seconds
from pyspark.sql.functions import col

from rateboard.functions.times import format_feed_time, timestamp_literal
from tests.support.rows import START
from tests.support.settings import session_settings

NUM_QUOTES = 60_000
NUM_CODES = 50
# Shuffling all the generated quotes, or even just their keys, exceeds this many bytes.
LARGE_SHUFFLE_BYTES = 3 * NUM_QUOTES


def generate_large_history(
    spark: SparkSession, num_codes: int = NUM_CODES, step: int = 1
) -> DataFrame:
    """Generate sell quotes with string columns.

    Row n has code C(n mod num_codes), a timestamp n * step seconds after `START`, and price n.
    """
    row_id = col("id")
    return spark.range(NUM_QUOTES, numPartitions=2).select(
        concat(lit("C"), row_id % num_codes).alias("code"),
        lit("sell").alias("side"),
        format_feed_time(
            timestamp_seconds(unix_seconds(timestamp_literal(START)) + row_id * step)
        ).alias("last_update"),
        row_id.cast("string").alias("price"),
    )


def _get_shuffle_file_sizes() -> dict[str, int]:
    sizes = {}
    for path in (
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path.name] = path.stat().st_size
    return sizes


def measure_remaining_shuffle_bytes(job: Callable[..., object], *args: object) -> int:
    """Run a job and return the total size of its shuffle files still on disk two seconds later."""
    existing_files = _get_shuffle_file_sizes()
    job(*args)
    sleep(2)
    return sum(
        size
        for name, size in _get_shuffle_file_sizes().items()
        if name not in existing_files
    )


def count_large_shuffles(
    spark: SparkSession, job: Callable[..., object], *args: object
) -> int:
    """Run a job with auto-broadcast joins disabled and count shuffles over `LARGE_SHUFFLE_BYTES`."""
    return sum(
        size > LARGE_SHUFFLE_BYTES for size in measure_shuffle_sizes(spark, job, *args)
    )


def measure_shuffle_sizes(
    spark: SparkSession, job: Callable[..., object], *args: object
) -> list[int]:
    """Run a job with auto-broadcast joins disabled and return each shuffle's size in bytes."""
    existing_files = _get_shuffle_file_sizes()
    observed_files = {}
    # Disable eager cleanup, or a shuffle could be written and deleted between two polls.
    disable_shuffle_cleanup = patch(
        "rateboard.sources.store.short_lived_shuffles", nullcontext
    )
    with disable_shuffle_cleanup, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with ThreadPoolExecutor() as pool:
            future = pool.submit(job, *args)
            # Poll while the job runs, since Spark may delete shuffle files before it finishes.
            while wait([future], timeout=0.2).not_done:
                observed_files |= _get_shuffle_file_sizes()
            future.result()
    sizes = {}
    for name, size in (observed_files | _get_shuffle_file_sizes()).items():
        if name not in existing_files:
            shuffle_id = name.split("_")[1]
            sizes[shuffle_id] = sizes.get(shuffle_id, 0) + size
    return list(sizes.values())
