"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import category
from rateboard.functions.numbers import AMOUNT_TYPE
from rateboard.functions.pricing import SELL
from rateboard.functions.times import utc_date
from rateboard.operators.quotes import first_arrivals, filter_positive_prices
from rateboard.operators.salting import join_lookup
from rateboard.session import materialize

RETENTION_PERCENTS = (1, 5, 10, 25, 50)
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2^13 registers, for a standard error of about one percent.
DISTINCT_SKETCH_BITS = 13
# Below this, a price with six decimals has at most 15 digits and round-trips through a double.
DOUBLE_PRECISION_LIMIT = 10**9


def estimate_retention_cutoffs(
    quotes: DataFrame, percents: Sequence[int] = RETENTION_PERCENTS
) -> DataFrame:
    """Estimate the cutoff time that retains the latest N% of quotes, for each N in `percents`."""
    quantiles = [1 - percent / 100 for percent in percents]
    summary = quotes.agg(
        count("*").alias("total_rows"),
        percentile_approx(
            unix_seconds("event_time"), quantiles, QUANTILE_ACCURACY
        ).alias("at"),
    )
    return summary.select(
        "total_rows", posexplode("at").alias("index", "second")
    ).select(
        lit(list(percents))[col("index")].alias("keep_percent"),
        "total_rows",
        timestamp_seconds("second").alias("cutoff_time"),
    )


def _approx_quantiles(value: Column, quantiles: dict[str, float]) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_monthly_price_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 sell prices per code and month. Each is an observed price.

    The sketch operates on doubles, so each estimate is resolved by rank among the decimal prices
    that cast to the same double. Below `DOUBLE_PRECISION_LIMIT` there is only one such price, so
    no lookup is needed.
    """
    group_cols = ["code", "month_start"]
    sell_quotes = filter_positive_prices(quotes, SELL).withColumn(
        "month_start", trunc("quote_date", "month")
    )
    price_double = col("price").cast("double")
    estimates = materialize(
        sell_quotes.groupBy(*group_cols).agg(
            count("*").alias("quote_count"),
            *_approx_quantiles(price_double, PRICE_QUANTILES),
        )
    )
    decimal_prices = {name: col(name).try_cast(AMOUNT_TYPE) for name in PRICE_QUANTILES}
    imprecise_estimates = estimates.filter(
        greatest(*PRICE_QUANTILES) >= DOUBLE_PRECISION_LIMIT
    )
    if imprecise_estimates.isEmpty():
        return estimates.withColumns(decimal_prices)
    return (
        estimates.join(
            _resolve_exact_prices(imprecise_estimates, sell_quotes, group_cols),
            group_cols,
            "left",
        )
        .withColumns(
            {
                name: coalesce(f"exact.{name}", price)
                for name, price in decimal_prices.items()
            }
        )
        .drop("exact")
    )


def _resolve_exact_prices(
    estimates: DataFrame, sell_quotes: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Map each quantile name to its `exact` price. At most 15,625 prices cast to one double."""
    targets = array(
        *(
            struct(
                lit(name), col(name).alias("estimate"), col("quote_count") * quantile
            )
            for name, quantile in PRICE_QUANTILES.items()
        )
    )
    price = col("price")
    price_double = col("price").cast("double")
    # All prices below the estimate are counted in one row, whose null price sorts first.
    price_counts = (
        join_lookup(sell_quotes, estimates, group_cols, col("event_time"))
        .select(*group_cols, price, inline(targets).alias("name", "estimate", "rank"))
        .filter(price_double <= col("estimate"))
        .groupBy(
            *group_cols,
            "name",
            "rank",
            when(price_double == col("estimate"), price).alias("price"),
        )
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "name").orderBy(price)
    )
    exact_price = coalesce(F.min(when(col("reached"), price)), F.max(price))
    return (
        price_counts.withColumn("reached", cumulative_count >= col("rank"))
        .groupBy(*group_cols, "name")
        .agg(exact_price.alias("price"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("name", "price"))).alias("exact"))
    )


def estimate_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Estimate the delay in seconds from event time to first arrival, per day and category."""
    delay = unix_seconds("received_at") - unix_seconds("event_time")
    return (
        first_arrivals(arrivals)
        .groupBy(
            utc_date(col("received_at")).alias("received_date"),
            category(col("code")).alias("category"),
        )
        .agg(
            count("*").alias("arrivals"),
            F.max(delay).alias("max_delay"),
            *_approx_quantiles(delay, DELAY_QUANTILES),
        )
    )


def estimate_active_instruments(quotes: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate the number of distinct codes quoted per day and over the trailing `window_days`.

    One HyperLogLog sketch is built per day. The sketches, rather than the quotes, are then
    replicated to every window that includes that day.
    """
    daily_sketches = quotes.groupBy("quote_date").agg(
        count("*").alias("quote_count"),
        # Hash the code first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("code"), DISTINCT_SKETCH_BITS).alias("codes"),
    )
    replicated_sketches = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )

    def current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    return (
        replicated_sketches.groupBy(date_add("quote_date", "age").alias("quote_date"))
        .agg(
            current_day_value(col("quote_count")).alias("quote_count"),
            current_day_value(hll_sketch_estimate("codes")).alias("instruments_day"),
            hll_sketch_estimate(hll_union_agg("codes")).alias(
                f"instruments_{window_days}d"
            ),
        )
        .filter(col("quote_count").isNotNull())
    )
