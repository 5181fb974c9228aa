"""Time series aggregations of prices: candles, spreads, averages, risk and top movers.

Only positive prices are included. Timestamps have one-second resolution, so a window over one
series and day has at most 86,400 rows. A window over an instrument's daily aggregates has one row
per calendar day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    stddev_samp,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import category
from rateboard.functions.numbers import divide_to_hundredths, or_zero
from rateboard.functions.pricing import SELL
from rateboard.functions.times import DAY, day_start_seconds, utc_date
from rateboard.operators.markups import compute_markup_totals
from rateboard.operators.quotes import (
    KEY,
    SERIES,
    align_sides,
    filter_positive_prices,
    with_previous_quote,
)


def candles(
    quotes: DataFrame, period_columns: Sequence[str] = ("quote_date",)
) -> DataFrame:
    """Aggregate each series into OHLC candles, grouped by `period_columns`."""
    return (
        filter_positive_prices(quotes)
        .groupBy(*SERIES, *period_columns)
        .agg(
            min_by("price", "event_time").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "event_time").alias("close_price"),
            F.count("*").alias("quote_count"),
        )
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return each code's daily sell close, with the previous calendar day's in `prev_close`."""
    closes = (
        filter_positive_prices(quotes, SELL)
        .groupBy("code", "quote_date")
        .agg(max_by("price", "event_time").alias("close_price"))
    )
    return closes.withColumn("prev_close", lag_consecutive_days("close_price"))


def lag_consecutive_days(column_name: str, days: int = 1) -> Column:
    """Lag a column by `days`, or return null across a date gap. Expects one row per code and day."""
    code_window = Window.partitionBy("code").orderBy("quote_date")
    is_consecutive = lag("quote_date", days).over(code_window) == date_sub(
        "quote_date", days
    )
    return when(is_consecutive, lag(column_name, days).over(code_window))


def log_return(close: Column, prev_close: Column) -> Column:
    """Compute the log return from `prev_close` to `close`."""
    return log(close.cast("double") / prev_close.cast("double"))


def compute_daily_spreads(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Compare the feed's spread with the spread after markups for each code and day."""
    pairs = align_sides(filter_positive_prices(quotes)).filter(
        col("spread").isNotNull()
    )
    daily_stats = pairs.groupBy(
        "code", utc_date(col("event_time")).alias("quote_date")
    ).agg(
        F.count("*").alias("pairs"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.round(F.sum("spread") / F.count("*"), 6)
        .cast("decimal(21,6)")
        .alias("mean_spread"),
    )
    board_spread = (
        col("mean_spread") + or_zero(col("total_sell")) - or_zero(col("total_buy"))
    )
    return daily_stats.join(compute_markup_totals(markups), "code", "left").select(
        *daily_stats.columns, board_spread.cast("decimal(22,6)").alias("board_spread")
    )


def time_weighted_means(quotes: DataFrame) -> DataFrame:
    """Compute daily means per series, weighting each price by the time until the next quote."""
    intervals = with_previous_quote(
        filter_positive_prices(quotes).select(*KEY, "price")
    ).dropna(subset="prev_time")
    start = unix_seconds("prev_time")
    end = unix_seconds("event_time")
    dates = sequence(utc_date(col("prev_time")), utc_date(timestamp_seconds(end - 1)))
    day_start = day_start_seconds(col("price_date"))
    seconds = (least(end, day_start + DAY) - greatest(start, day_start)).cast("int")
    weighted_mean = F.sum(col("prev_price") * seconds).cast("double") / F.sum(seconds)
    return (
        intervals.withColumn("price_date", explode(dates))
        .groupBy(*SERIES, "price_date")
        .agg(F.sum(seconds).alias("covered_seconds"), weighted_mean.alias("mean_price"))
    )


def compute_rolling_24h_stats(quotes: DataFrame) -> DataFrame:
    """Compute each code's trailing 24-hour count, low, high and mean at every sell quote.

    A sliding window frame would be fully re-aggregated for each row. Since 24 hours span the start
    of today and the rest of yesterday, two running aggregates suffice: each quote is copied into
    the next day, then today's quotes are aggregated forwards and the copies backwards.
    """
    sells = filter_positive_prices(quotes, SELL).select("code", "event_time", "price")
    replicated = sells.withColumn("days_late", explode(array(lit(0), lit(1))))
    day = date_add(utc_date(col("event_time")), "days_late")
    second_of_day = pmod(unix_seconds("event_time"), lit(DAY))
    # A copy sorts just before today's quote at the same second, to exclude quotes exactly 24h old.
    keyed = replicated.withColumns(
        {"day": day, "tick": second_of_day * 2 - col("days_late")}
    )
    day_window = Window.partitionBy("code", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_partials(
        aggregate: Callable[[Column], Column],
    ) -> tuple[Column, Column]:
        today, yesterday = (
            when(col("days_late") == offset, col("price")) for offset in (0, 1)
        )
        return (
            aggregate(today).over(day_window.orderBy("tick")),
            aggregate(yesterday).over(day_window.orderBy(desc("tick"))),
        )

    count = sum(compute_partials(F.count))
    price_sum = sum(
        map(or_zero, compute_partials(lambda price: F.sum(price.cast("double"))))
    )
    rolling_stats = keyed.withColumns(
        {
            "quote_count": count,
            "low_price": least(*compute_partials(F.min)),
            "high_price": greatest(*compute_partials(F.max)),
            "mean_price": price_sum / count,
        }
    )
    return rolling_stats.filter(col("days_late") == 0).drop("days_late", "day", "tick")


def compute_monthly_risk(quotes: DataFrame) -> DataFrame:
    """Compute the volatility of daily sell closes and the maximum drawdown per code and month.

    The maximum drawdown is either intraday or runs from an earlier day's high to a later day's low.
    """

    def compute_drawdown(peak: Column, price: Column) -> Column:
        return (peak - price).cast("double") / peak.cast("double")

    day_window = Window.partitionBy("code", "quote_date").orderBy("event_time")
    daily_stats = (
        filter_positive_prices(quotes, SELL)
        .withColumn(
            "fall", compute_drawdown(F.max("price").over(day_window), col("price"))
        )
        .groupBy("code", "quote_date")
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "event_time").alias("close"),
            F.max("fall").alias("fall"),
        )
        .withColumn("month_start", trunc("quote_date", "month"))
        .withColumn(
            "day_return", log_return(col("close"), lag_consecutive_days("close"))
        )
    )
    month_window = Window.partitionBy("code", "month_start").orderBy("quote_date")
    prior_peak = F.max("high").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_stats.withColumn(
            "fall", greatest("fall", compute_drawdown(prior_peak, col("low")))
        )
        .groupBy("code", "month_start")
        .agg(
            F.count("day_return").alias("return_days"),
            stddev_samp("day_return").alias("volatility"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def rank_top_movers(quotes: DataFrame, count: int = 5) -> DataFrame:
    """Rank the top codes per day and category by absolute day-over-day percentage change in close."""
    close = col("close_price")
    prev_close = col("prev_close")
    changes = get_daily_closes(quotes).filter(prev_close.isNotNull())
    changes = changes.withColumns(
        {
            "category": category(col("code")),
            "change_percentage": divide_to_hundredths(
                (close - prev_close) * 100, prev_close
            ),
        }
    )
    rank_window = Window.partitionBy("quote_date", "category").orderBy(
        F.abs("change_percentage").desc(), "code"
    )
    top = changes.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= count
    )
    return top.select(
        "quote_date",
        "category",
        col("place").cast("long"),
        "code",
        close,
        prev_close,
        "change_percentage",
    )
