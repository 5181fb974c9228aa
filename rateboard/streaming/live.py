"""The live backend: one query that streams polls and markup requests and publishes the boards."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rateboard.jobs.boards import update_boards
from rateboard.jobs.ingest import merge_and_correct
from rateboard.jobs.markups import merge_requests
from rateboard.jobs.publish import publish_live_boards
from rateboard.jobs.upkeep import RETENTION_PERIOD
from rateboard.session import side_by_side
from rateboard.sources.inputs import SCHEMAS
from rateboard.sources.literals import column_types
from rateboard.sources.store import Store, Transaction
from rateboard.streaming import runner


def apply_both_logs(txn: Transaction, batch_df: DataFrame) -> None:
    """Apply a mixed batch of polls and markup requests, then update the boards once."""
    requests = _select_log_rows(batch_df, "markup_requests")
    with side_by_side(batch_df.sparkSession) as submit:
        submit(merge_and_correct, txn, _select_log_rows(batch_df, "feed_polls"))
        if not requests.isEmpty():
            merge_requests(txn, requests)
    update_boards(txn)


def _select_log_rows(batch_df: DataFrame, log_name: str) -> DataFrame:
    columns = [name for name, _ in column_types(SCHEMAS[log_name])]
    return batch_df.filter(col(columns[0]).isNotNull()).select(*columns)


LIVE_JOB = runner.StreamJob("live", "feed_polls", apply_both_logs)


def start_live_boards(
    store: Store,
    polls_dir: str,
    requests_dir: str,
    boards_dir: str,
    trigger_interval: str | None = runner.POLL_INTERVAL,
    retention: timedelta = RETENTION_PERIOD,
) -> StreamingQuery:
    """Stream both input directories and publish the boards after each micro-batch.

    With `trigger_interval=None`, the query stops once all available files are processed.

    The boards are initialized from the stored history. A batch that is replayed after a restart
    leaves the tables unchanged but still publishes, so clients never miss its prices.
    """
    polls = runner.read_log_stream(store.spark, "feed_polls", polls_dir)
    requests = runner.read_log_stream(store.spark, "markup_requests", requests_dir)
    return runner.run_batches(
        LIVE_JOB,
        store,
        polls.unionByName(requests, allowMissingColumns=True),
        trigger_interval,
        retention,
        after_commit=lambda: publish_live_boards(store, boards_dir),
    )
