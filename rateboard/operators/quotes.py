"""Parsing of raw quotes, and basic queries over the quote history.

A *quote* has a code, a side, an event_time, a quote_date and a nullable price. A *series* is
identified by code and side. Event times are unique within a series and have whole-second
precision.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, desc, max_by, row_number, when
from pyspark.sql.functions import col

from rateboard.functions.numbers import to_number
from rateboard.functions.pricing import BUY, SELL
from rateboard.functions.times import (
    extract_feed_time_digits,
    timestamp_from_digits,
    utc_date,
)
from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.keyed import first_per_key
from rateboard.operators.ordering import BLOCK, with_time_blocks, with_lag_columns

SERIES = ["code", "side"]
KEY = ["code", "side", "event_time"]
TEXT_KEY = ["code", "side", "last_update"]


def with_event_time(df: DataFrame, raw_time: Column | None = None) -> DataFrame:
    """Add `event_time`, parsed from `raw_time` (default: `last_update`); null if invalid."""
    digits = extract_feed_time_digits(
        col("last_update") if raw_time is None else raw_time
    )
    with_digits = df.withColumn("digits", digits)
    return with_column_evaluated_once(
        with_digits, "event_time", timestamp_from_digits(col("digits"))
    ).drop("digits")


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Keep the raw rows that have a valid timestamp, and add it as `event_time`."""
    return with_event_time(df).filter(col("event_time").isNotNull())


def filter_invalid_times(df: DataFrame) -> DataFrame:
    """Return the raw rows that have no valid timestamp, unchanged."""
    return with_event_time(df).filter(col("event_time").isNull()).drop("event_time")


def with_typed_values(df: DataFrame) -> DataFrame:
    """Derive `quote_date` from `event_time` and parse `price`, keeping its text in `price_text`.

    Non-numeric prices become null.
    """
    raw_price = col("price")
    return df.withColumns(
        {
            "quote_date": utc_date(col("event_time")),
            "price": to_number(raw_price),
            "price_text": raw_price,
        }
    )


def parse_quotes(df: DataFrame) -> DataFrame:
    """Parse raw string rows into typed quotes, dropping those without a valid timestamp."""
    return with_typed_values(filter_valid_times(df))


def parse_arrivals(df: DataFrame) -> DataFrame:
    """Parse incoming rows that have a code, a side and a valid timestamp. Duplicates are kept."""
    return parse_quotes(df.filter(col("code").isNotNull() & col("side").isNotNull()))


def arrival_rejection_reason() -> Column:
    """Return a row's rejection reason, or null if its key is complete. Requires `event_time`."""
    return (
        when(col("code").isNull(), "no code")
        .when(col("side").isNull(), "no side")
        .when(col("event_time").isNull(), "no valid time")
    )


def get_rejected_arrivals(df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that `parse_arrivals` drops, with a `reason` column."""
    checked = with_event_time(df).withColumn("reason", arrival_rejection_reason())
    return checked.filter(col("reason").isNotNull()).drop("event_time").distinct()


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate arrivals by key, keeping the first arrival as an insert would."""
    candidates = arrivals.select(
        *KEY, "quote_date", "price", "price_text", "arrival_id", "received_at"
    )
    return first_per_key(candidates, KEY, ["arrival_id"])


def filter_positive_prices(quotes: DataFrame, side: str | None = None) -> DataFrame:
    """Keep the quotes with a positive price, optionally restricted to one side."""
    filtered = quotes if side is None else quotes.filter(col("side") == side)
    return with_column_evaluated_once(filtered, "price", col("price")).filter(
        col("price") > 0
    )


def select_series(quotes: DataFrame, code: str, side: str) -> DataFrame:
    """Return the event times and prices of one instrument and side."""
    series = quotes.filter((col("code") == code) & (col("side") == side))
    return series.select("event_time", "price")


def newest_first() -> list[Column]:
    """Return the history's sort order: newest first, with ties broken by code and then side."""
    return [desc("event_time"), asc("code"), asc("side")]


def latest_n_per_group(
    df: DataFrame, group_cols: list[str], n: int, time: str = "event_time"
) -> DataFrame:
    """Keep the latest `n` rows per group, ranked from 1 in `recency`.

    Spark pushes this limit down to the map tasks, so each task shuffles at most `n` rows per
    group, regardless of group size.
    """
    recency = row_number().over(Window.partitionBy(*group_cols).orderBy(desc(time)))
    return df.withColumn("recency", recency).filter(col("recency") <= n)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the time and price of the latest quote per series, even if the price is null."""
    return quotes.groupBy(*SERIES).agg(
        F.max("event_time").alias("event_time"),
        max_by("price", "event_time").alias("price"),
    )


def get_latest_with_previous(quotes: DataFrame, time: str = "event_time") -> DataFrame:
    """Return the latest quote per series, with the previous one in `prev_time` and `prev_price`."""

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(when(col("recency") == rank, col(name)))

    return (
        latest_n_per_group(quotes, SERIES, 2, time)
        .groupBy(*SERIES)
        .agg(
            value_at_rank(1, time).alias(time),
            value_at_rank(1, "price").alias("price"),
            value_at_rank(2, time).alias("prev_time"),
            value_at_rank(2, "price").alias("prev_price"),
        )
    )


def with_previous_quote(quotes: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Add `prev_time` and `prev_price` from the previous quote in the same series.

    Set `in_blocks` if the quotes already have time blocks, to reuse them and their partitioning.
    """
    with_blocks = quotes if in_blocks else with_time_blocks(quotes)
    return with_lag_columns(
        with_blocks, SERIES, "event_time", prev_time="event_time", prev_price="price"
    ).drop(BLOCK)


def align_sides(quotes: DataFrame) -> DataFrame:
    """Pivot buy and sell quotes into one row per code and time, keeping unmatched quotes.

    Equivalent to a full outer join of the two sides, using one scan and one aggregation.
    """
    is_buy = col("side") == BUY
    is_sell = col("side") == SELL
    return (
        quotes.filter(col("side").isin(BUY, SELL))
        .groupBy("code", "event_time")
        .agg(
            F.max(when(is_buy, col("price"))).alias("buy_price"),
            F.max(when(is_sell, col("price"))).alias("sell_price"),
            bool_or(is_buy).alias("has_buy"),
            bool_or(is_sell).alias("has_sell"),
        )
        .withColumn("spread", col("sell_price") - col("buy_price"))
    )
