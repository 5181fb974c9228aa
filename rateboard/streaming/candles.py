"""Hourly candles from the stream of quote arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rateboard.functions.times import hour_start
from rateboard.operators.charts import candles
from rateboard.operators.keyed import first_per_key, semi_join
from rateboard.operators.quotes import KEY, first_arrivals, parse_arrivals
from rateboard.session import cached, side_by_side
from rateboard.sources.store import Table, Transaction, collect_distinct_dates
from rateboard.streaming.runner import StreamJob

HOURLY_CANDLES = Table(
    "hourly_candles",
    "code string, side string, hour_start timestamp, open_price decimal(20,6), "
    "high_price decimal(20,6), low_price decimal(20,6), close_price decimal(20,6), "
    "quote_count bigint, quote_date date",
    key=("code", "side", "hour_start"),
    dated_by="quote_date",
)
# Each batch's first arrival per key. Arrivals without a price are included, since they still take
# precedence over later duplicates.
CANDLE_QUOTES = Table(
    "candle_quotes",
    "code string, side string, event_time timestamp, quote_date date, price decimal(20,6), "
    "arrival_id bigint",
    key=("arrival_id",),
    dated_by="quote_date",
)


def _with_hour(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("hour_start", hour_start(col("event_time")))


def update_candles(txn: Transaction, batch_df: DataFrame) -> None:
    """Recompute the hourly candles affected by the batch, no matter how late its rows are."""
    key_cols = HOURLY_CANDLES.key
    arrivals = first_arrivals(parse_arrivals(batch_df)).drop(
        "received_at", "price_text"
    )
    with cached(arrivals):
        days = collect_distinct_dates(arrivals, "quote_date")
        affected_hours = _with_hour(arrivals).select(*key_cols).distinct()
        stored_quotes = semi_join(
            _with_hour(txn.read(CANDLE_QUOTES, days)), affected_hours, key_cols
        )
        quotes = first_per_key(
            stored_quotes.unionByName(_with_hour(arrivals)), KEY, ["arrival_id"]
        )
        updated_candles = candles(quotes, ["quote_date", "hour_start"])
        with side_by_side(batch_df.sparkSession) as submit:
            submit(txn.append, CANDLE_QUOTES, arrivals)
            submit(txn.replace, HOURLY_CANDLES, affected_hours, updated_candles, days)


CANDLES_JOB = StreamJob("candles", "quote_arrivals", update_candles)
