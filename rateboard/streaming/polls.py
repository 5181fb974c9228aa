"""Streaming jobs for feed polls. Their results don't depend on the order in which polls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rateboard.functions.times import utc_date
from rateboard.jobs.boards import update_boards
from rateboard.jobs.ingest import merge_and_correct
from rateboard.operators import feed
from rateboard.operators.keyed import filter_new_rows
from rateboard.sources.store import Table, Transaction, collect_distinct_dates
from rateboard.streaming.runner import StreamJob

FEED_QUOTES = Table(
    "feed_quotes",
    "poll_id bigint, entry_no bigint, side string, code string, event_time timestamp, "
    "price decimal(20,6), fetched_date date",
    key=("poll_id", "entry_no", "side"),
    dated_by="fetched_date",
)


def append_feed_quotes(txn: Transaction, polls: DataFrame) -> None:
    """Append a buy and a sell quote for each valid entry, skipping polls already stored."""
    fetched_date = utc_date(col("fetched_at"))
    days = collect_distinct_dates(
        polls.withColumn("fetched_date", fetched_date), "fetched_date"
    )
    new_polls = filter_new_rows(
        polls.distinct(), txn.read(FEED_QUOTES, days), ["poll_id"]
    )
    quotes = feed.unpivot_sides(
        feed.filter_valid_entries(feed.parse_feed_entries(new_polls))
    )
    txn.append(FEED_QUOTES, quotes.withColumn("fetched_date", fetched_date))


def merge_into_boards(txn: Transaction, polls: DataFrame) -> None:
    """Merge polls into the stored history and update both boards."""
    merge_and_correct(txn, polls)
    update_boards(txn)


FEED_QUOTES_JOB = StreamJob("feed-quotes", "feed_polls", append_feed_quotes)
HISTORY_JOB = StreamJob("history", "feed_polls", merge_and_correct)
BOARDS_JOB = StreamJob("boards", "feed_polls", merge_into_boards)
