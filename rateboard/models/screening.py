"""Compute anomaly scores for incoming quotes against each instrument's price history.

The history itself contains bad prices, so estimates use medians across days for robustness. Prices
are compared on a log scale, so a price ten times too high scores the same as one ten times too low.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    datediff,
    exp,
    greatest,
    hypot,
    lag,
    least,
    lit,
    log,
    median,
    min_by,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.numbers import to_number
from rateboard.functions.times import HOUR, utc_date
from rateboard.operators.quotes import (
    arrival_rejection_reason,
    filter_positive_prices,
    with_event_time,
)
from rateboard.operators.salting import join_salted_aggregates, salted, aggregate_salted

# A quote with this absolute z-score has an anomaly score of 0.5; larger deviations are suspect.
SUSPECT_DEVIATION = 8.0
# A price off by more than this factor is suspect, regardless of volatility or how stale the history is.
SUSPECT_FACTOR = 5
# Allowed clock skew: how far a quote's event time may be ahead of the time it was received.
CLOCK_TOLERANCE = HOUR

# The price level is a rolling median over this many quoted days, so one outlier day cannot set it.
LEVEL_DAYS = 3
# Volatility is also measured over this many quoted days to account for price trends.
TREND_DAYS = 7
# Floor on daily volatility, since even a historically constant price can move.
MIN_DAILY_MOVE = 0.005
# Prior daily volatility and its weight in days, which dominate while an instrument has little history.
PRIOR_DAILY_MOVE = 0.02
PRIOR_DAYS = 5
# Floor on the intraday standard deviation, to cover the bid-ask spread.
MIN_SCATTER = 0.01

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_TO_SD_FACTOR = 1.4826


def fit_price_profiles(quotes: DataFrame) -> DataFrame:
    """Estimate each code's daily price `level`, volatility (`daily_move`) and intraday `scatter`."""
    code_window = Window.partitionBy("code")
    date_window = code_window.orderBy("quote_date")

    def scaled_abs_return(offset: int) -> Column:
        abs_return = F.abs(col("middle") - lag("middle", offset).over(date_window))
        return abs_return / sqrt(
            datediff("quote_date", lag("quote_date", offset).over(date_window))
        )

    recent_prices = collect_list("middle").over(
        date_window.rowsBetween(1 - LEVEL_DAYS, 0)
    )
    daily_stats = _compute_daily_trimmed_stats(quotes).withColumns(
        {
            "recent": sort_array(recent_prices),
            "step": scaled_abs_return(1),
            "trend": scaled_abs_return(TREND_DAYS),
        }
    )
    level = when(size("recent") == LEVEL_DAYS, col("recent")[LEVEL_DAYS // 2])
    # A code's first days have an incomplete window, so backfill them with its first available level.
    first_level = min_by(level, when(level.isNotNull(), col("quote_date"))).over(
        code_window
    )
    median_price, median_step, median_trend, median_scatter = (
        median(name).over(code_window)
        for name in ("middle", "step", "trend", "scatter")
    )
    observed_volatility = greatest(
        greatest(median_step, median_trend) * MAD_TO_SD_FACTOR, lit(MIN_DAILY_MOVE)
    )
    n_returns = F.count("step").over(code_window)
    volatility = (n_returns * observed_volatility + PRIOR_DAYS * PRIOR_DAILY_MOVE) / (
        n_returns + PRIOR_DAYS
    )
    return daily_stats.select(
        "code",
        "quote_date",
        coalesce(level, first_level, median_price).alias("level"),
        volatility.alias("daily_move"),
        greatest(median_scatter, lit(MIN_SCATTER)).alias("scatter"),
    )


def _compute_daily_trimmed_stats(quotes: DataFrame) -> DataFrame:
    """Compute the trimmed mean and untrimmed standard deviation of log prices per code and day."""
    log_price = log(col("price").cast("double"))
    count = F.count("*")
    trimmed_mean = try_divide(
        F.sum(log_price) - F.min(log_price) - F.max(log_price), count - 2
    )
    daily_mean = when(count > 2, trimmed_mean).otherwise(avg(log_price))
    return (
        filter_positive_prices(quotes)
        .groupBy("code", "quote_date")
        .agg(daily_mean.alias("middle"), stddev_pop(log_price).alias("scatter"))
    )


def _compute_expected_levels(profiles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the as-of level and age-adjusted standard deviation for each code and day in `wanted`.

    Days before the start of a code's history use its first level.
    """
    profile = struct(
        col("quote_date").alias("learned_on"), "level", "daily_move", "scatter"
    )
    timeline = profiles.select(
        "code", "quote_date", profile.alias("profile")
    ).unionByName(wanted, allowMissingColumns=True)
    code_window = Window.partitionBy("code")
    as_of_profile = coalesce(
        F.max("profile").over(code_window.orderBy("quote_date")),
        F.min("profile").over(code_window),
    )
    matched = timeline.withColumn("nearest", as_of_profile).filter(
        col("profile").isNull()
    )
    age_days = F.abs(datediff("quote_date", "nearest.learned_on")) + LEVEL_DAYS - 1
    estimated_stddev = hypot(
        "nearest.scatter", col("nearest.daily_move") * sqrt(age_days)
    )
    capped_stddev = least(
        estimated_stddev, lit(math.log(SUSPECT_FACTOR) / SUSPECT_DEVIATION)
    )
    return matched.select(
        *wanted.columns, "nearest.level", capped_stddev.alias("usual_move")
    )


def _defect_reason() -> Column:
    """Return a row's validation error, independent of price history, or null if it is valid."""
    clock_skew = unix_seconds("event_time") - unix_seconds("received_at")
    return coalesce(
        arrival_rejection_reason(),
        when(col("price").isNull(), "no price")
        .when(col("price") <= 0, "price not above 0")
        .when(clock_skew > CLOCK_TOLERANCE, "time in the future"),
    )


def score_arrivals(raw_arrivals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Give each distinct arrival an anomaly score from 0 (normal) to 1 (invalid) and a reason.

    Rows that fail validation score 1. Valid rows for an instrument with no history score 0.5 and
    are not flagged as suspect, since there is no evidence either way.
    """
    arrivals = with_event_time(raw_arrivals.distinct()).withColumns(
        {"price": to_number(col("price")), "quote_date": utc_date(col("event_time"))}
    )
    join_keys = ["code", "quote_date"]
    arrivals = salted(arrivals, "arrival_id")
    expected = _compute_expected_levels(
        profiles, aggregate_salted(arrivals.dropna(subset=join_keys), join_keys)
    )
    log_price = log(when(col("price") > 0, col("price").cast("double")))
    enriched_arrivals = join_salted_aggregates(
        arrivals, expected, join_keys, "left"
    ).withColumns(
        {
            "defect": _defect_reason(),
            "deviation": (log_price - col("level")) / col("usual_move"),
        }
    )
    deviation = col("deviation")
    deviation_score = deviation**2 / (deviation**2 + SUSPECT_DEVIATION**2)
    score = when(col("defect").isNotNull(), 1.0).otherwise(
        coalesce(deviation_score, lit(0.5))
    )
    deviation_reason = (
        when(deviation.isNull(), "no history")
        .when(deviation > SUSPECT_DEVIATION, "price too high")
        .when(deviation < -SUSPECT_DEVIATION, "price too low")
        .otherwise("ordinary")
    )
    return enriched_arrivals.select(
        "arrival_id",
        "code",
        "side",
        "event_time",
        "price",
        exp("level").alias("expected_price"),
        deviation,
        score.alias("score"),
        (score > 0.5).alias("suspect"),
        coalesce("defect", deviation_reason).alias("reason"),
    )
