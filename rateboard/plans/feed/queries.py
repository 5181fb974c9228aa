"""Parsing, validation and ingestion of quote feed polls."""

from pyspark.sql import DataFrame, SparkSession

from rateboard.jobs.ingest import load_and_correct, load_polls, quarantine_files
from rateboard.jobs.setup import import_history
from rateboard.operators import feed
from rateboard.operators.quotes import KEY
from rateboard.plans.scratch import create_empty_store, create_store_with_quotes
from rateboard.session import new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.sources.landing import land_polls, scan_landed_polls
from rateboard.sources.tables import HISTORY, POLL_LOG, REJECTED_FEED
from rateboard.streaming.runner import split_log


def ingest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingestion cycle: parse polls into quotes, insert new keys and correct the prices."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_history(store, inputs.history(), correct=True)
    load_and_correct(store, inputs.table("feed_polls"))
    return store.read(HISTORY).select(*KEY, "price")


def ingest_run_log(spark: SparkSession, data_dir: str, num_runs: int = 2) -> DataFrame:
    """Load the polls incrementally, and return the log of what each poll added to the history."""
    inputs = Inputs(spark, data_dir)
    store = create_store_with_quotes(inputs)
    polls = inputs.table("feed_polls")
    *initial_batches, _ = split_log(polls, num_runs)
    # The last run receives the full log and resumes from where the previous runs stopped.
    for batch in (*initial_batches, polls):
        load_polls(store, batch)
    return store.read(POLL_LOG)


def feed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed documents as files, then flatten them into one row per entry with a code."""
    inputs = Inputs(spark, data_dir)
    landing_dir = new_work_path(spark, "landing")
    land_polls(inputs.table("feed_polls"), landing_dir)
    landed = scan_landed_polls(spark, landing_dir)
    quarantine_files(create_empty_store(inputs), landed.rejects)
    return feed.filter_entries_with_code(feed.parse_feed_entries(landed.polls))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the polls and entries that cannot be loaded, keeping their raw text for repair."""
    inputs = Inputs(spark, data_dir)
    rejects = feed.get_rejected_entries(
        feed.parse_feed_entries(inputs.table("feed_polls"))
    )
    return create_empty_store(inputs).save(REJECTED_FEED, rejects)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of feed entries to detect schema drift."""
    return feed.detect_schema_drift(Inputs(spark, data_dir).table("feed_polls"))
