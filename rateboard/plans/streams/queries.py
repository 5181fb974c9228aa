"""Queries that replay a full log through a streaming job, stopping it after each batch.

Each query returns the job's output table once all input has been processed.
"""

from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateboard.jobs.boards import refresh_boards
from rateboard.jobs.publish import publish_live_boards
from rateboard.jobs.setup import import_history, import_markups, import_promotions
from rateboard.operators.boards import BOARD_COLUMNS, diff_boards
from rateboard.operators.columns import union_by_name
from rateboard.operators.quotes import KEY
from rateboard.plans.scratch import create_empty_store
from rateboard.session import new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.sources.store import COMPRESSION, Store
from rateboard.sources.tables import BOARDS, HISTORY, MARKUPS, PROMOTIONS
from rateboard.streaming.alerts import ALERTS_JOB, PRICE_ALERTS
from rateboard.streaming.candles import CANDLES_JOB, HOURLY_CANDLES
from rateboard.streaming.live import start_live_boards
from rateboard.streaming.pairs import PAIRS_JOB, SIDE_PAIRS
from rateboard.streaming.polls import (
    BOARDS_JOB,
    FEED_QUOTES,
    FEED_QUOTES_JOB,
    HISTORY_JOB,
)
from rateboard.streaming.requests import MARKUPS_JOB, PROMOTIONS_JOB
from rateboard.streaming.runner import StreamJob, replay, split_log
from rateboard.streaming.sessions import SESSIONS_JOB, read_sessions


def _replay_into_store(
    job: StreamJob, inputs: Inputs, with_markups: bool = False
) -> Store:
    store = create_empty_store(inputs)
    if with_markups:
        import_markups(store, inputs.table("markups"))
    replay(job, store, inputs.table(job.log))
    return store


def stream_feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the poll stream into buy and sell rows."""
    store = _replay_into_store(FEED_QUOTES_JOB, Inputs(spark, data_dir))
    return store.read(FEED_QUOTES).drop("fetched_date")


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes and corrections from the poll stream into an initially empty history table."""
    return (
        _replay_into_store(HISTORY_JOB, Inputs(spark, data_dir))
        .read(HISTORY)
        .select(*KEY, "price")
    )


def stream_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both boards with marked-up prices computed from the raw poll stream."""
    store = _replay_into_store(BOARDS_JOB, Inputs(spark, data_dir), with_markups=True)
    return store.read(BOARDS).select(*BOARD_COLUMNS)


def stream_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of markup requests to the stored markups."""
    return _replay_into_store(
        MARKUPS_JOB, Inputs(spark, data_dir), with_markups=True
    ).read(MARKUPS)


def stream_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of post and toggle requests to the stored promotions."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_promotions(store, inputs.table("promotions"))
    replay(PROMOTIONS_JOB, store, inputs.table(PROMOTIONS_JOB.log))
    return store.read(PROMOTIONS).drop("request_id")


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into hourly candles, including late data and ignoring duplicates."""
    return (
        _replay_into_store(CANDLES_JOB, Inputs(spark, data_dir))
        .read(HOURLY_CANDLES)
        .drop("quote_date")
    )


def stream_side_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote's buy and sell rows, which arrive separately, to compute the live spread."""
    return _replay_into_store(PAIRS_JOB, Inputs(spark, data_dir)).read(SIDE_PAIRS)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming quote changes its series' price by 2% or more."""
    return _replay_into_store(ALERTS_JOB, Inputs(spark, data_dir)).read(PRICE_ALERTS)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quotes to track the periods in which each instrument is actively quoted."""
    return read_sessions(
        _replay_into_store(SESSIONS_JOB, Inputs(spark, data_dir)).snapshot()
    )
