"""Alerts for incoming quotes that move a series' current price sharply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rateboard.operators.ordering import look_ahead, preceding_min, with_time_blocks
from rateboard.operators.quotes import (
    KEY,
    SERIES,
    first_arrivals,
    get_latest_quotes,
    filter_positive_prices,
    parse_arrivals,
    with_previous_quote,
)
from rateboard.session import cached, side_by_side
from rateboard.sources.store import Table, Transaction
from rateboard.streaming.runner import StreamJob

ALERT_THRESHOLD_PERCENT = 2

PRICE_ALERTS = Table(
    "price_alerts",
    "arrival_id bigint, code string, side string, event_time timestamp, price decimal(20,6), "
    "prev_time timestamp, prev_price decimal(20,6)",
    key=("arrival_id",),
)
CURRENT_QUOTES = Table(
    "current_quotes",
    "code string, side string, event_time timestamp, price decimal(20,6)",
    key=("code", "side"),
)


def get_successive_quotes(current_quotes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return `current_quotes` plus the deduplicated `arrivals` that successively supersede them.

    An arrival becomes current if no quote with a later event time arrived before it. Equivalently,
    its arrival_id is lower than that of every later quote, which a time-ordered scan can check
    without processing a whole series in a single task.
    """
    current_times = current_quotes.select(*SERIES, col("event_time").alias("held_time"))
    scanned_df = look_ahead(
        with_time_blocks(arrivals),
        SERIES,
        ["event_time"],
        current_times,
        rival=preceding_min(col("arrival_id")),
    )
    newer_df = scanned_df.filter(
        col("held_time").isNull() | (col("event_time") > col("held_time"))
    )
    in_order_df = newer_df.filter(
        col("rival").isNull() | (col("arrival_id") < col("rival"))
    )
    return in_order_df.select("arrival_id", *KEY, "price").unionByName(
        current_quotes, allowMissingColumns=True
    )


def filter_large_moves(
    quotes: DataFrame, min_percent: int = ALERT_THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the quotes whose price differs from the previous quote's by at least `min_percent`."""
    abs_change = F.abs(col("price") - col("prev_price"))
    return with_previous_quote(quotes).filter(
        abs_change * 100 >= col("prev_price") * min_percent
    )


def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
    """Append the batch's alerts and update each series' current quote.

    Batches must arrive in arrival_id order; row order within a batch doesn't matter.
    """
    with cached(
        first_arrivals(filter_positive_prices(parse_arrivals(batch_df))).drop(
            "price_text"
        )
    ) as arrivals:
        successive_quotes = get_successive_quotes(txn.read(CURRENT_QUOTES), arrivals)
        with cached(successive_quotes), side_by_side(batch_df.sparkSession) as submit:
            submit(txn.overwrite, CURRENT_QUOTES, get_latest_quotes(successive_quotes))
            submit(txn.append, PRICE_ALERTS, filter_large_moves(successive_quotes))


ALERTS_JOB = StreamJob("alerts", "quote_arrivals", append_alerts)
