"""Data quality checks for rows that would break the boards or make them misleading."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    count_if,
    first,
    get,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.numbers import to_number
from rateboard.functions.times import format_feed_time, time_bucket
from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.keyed import semi_join
from rateboard.operators.ordering import BLOCK, with_time_blocks, with_neighbour_values
from rateboard.operators.quotes import (
    KEY,
    SERIES,
    filter_positive_prices,
    with_event_time,
)
from rateboard.operators.salting import (
    SALT,
    join_salted_aggregates,
    salted,
    aggregate_salted,
)
from rateboard.session import materialize

GAP_THRESHOLD = timedelta(hours=48)


def profile_data_quality(history: DataFrame) -> DataFrame:
    """Count rows with each kind of invalid time or price per code in the string-typed history."""
    parsed = with_column_evaluated_once(
        with_event_time(history), "number", to_number(col("price"))
    )
    has_valid_time = col("event_time").isNotNull()
    return parsed.groupBy("code").agg(
        F.count("*").alias("row_count"),
        count_if(~has_valid_time).alias("bad_times"),
        count_if(col("price").isNull()).alias("null_prices"),
        count_if(col("price").isNotNull() & col("number").isNull()).alias("bad_prices"),
        count_if(col("number") <= 0).alias("nonpositive_prices"),
        count_if(has_valid_time & (col("number") > 0)).alias("clean_rows"),
    )


def find_text_order_errors(history: DataFrame) -> DataFrame:
    """Find series whose lexicographically greatest timestamp is not their latest.

    Timestamps use a day-first format, so a store that sorts them as strings puts 31 January after
    1 February.
    """
    latest = (
        with_event_time(history)
        .groupBy(*SERIES)
        .agg(
            F.max("last_update").alias("text_last_update"),
            to_number(max_by("price", "last_update")).alias("text_price"),
            format_feed_time(F.max("event_time")).alias("true_last_update"),
            to_number(max_by("price", "event_time")).alias("true_price"),
        )
    )
    return latest.filter(~col("text_last_update").eqNullSafe(col("true_last_update")))


def find_discarded_prices(quotes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return arrivals whose price differs from the one an insert retains for the same key."""
    distinct = arrivals.select(
        "arrival_id", *KEY, col("price").alias("offered_price")
    ).distinct()
    incoming = salted(distinct, "arrival_id")
    earliest = aggregate_salted(
        incoming, KEY, min_by("offered_price", "arrival_id").alias("first_price")
    )
    # Semi-join first, so that a small batch of arrivals doesn't shuffle the entire history.
    stored = semi_join(quotes, earliest, KEY).select(
        *KEY, struct("price").alias("stored")
    )
    in_history = col("stored").isNotNull()
    retained_prices = earliest.join(stored, KEY, "left").select(
        *KEY,
        SALT,
        when(in_history, col("stored.price"))
        .otherwise(col("first_price"))
        .alias("kept_price"),
        when(in_history, "history").otherwise("arrival").alias("kept_from"),
    )
    return (
        join_salted_aggregates(incoming, retained_prices, KEY)
        .filter(~col("offered_price").eqNullSafe(col("kept_price")))
        .select("arrival_id", *KEY, "offered_price", "kept_price", "kept_from")
    )


def find_quote_gaps(
    quotes: DataFrame, longer_than: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Find gaps over the threshold per series, including from its last quote to the end of history.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so quotes are first
    aggregated to each bucket's min and max time. The series window then sees one row per bucket.
    """
    threshold = int(longer_than.total_seconds())
    if threshold < 1:
        raise ValueError("longer_than must be at least one second")
    buckets = materialize(
        quotes.groupBy(
            *SERIES, time_bucket(col("event_time"), threshold).alias("slot")
        ).agg(
            F.min("event_time").alias("oldest"), F.max("event_time").alias("gap_start")
        )
    )
    history_end = buckets.select(F.max("gap_start")).scalar()
    next_quote_time = lead("oldest").over(Window.partitionBy(*SERIES).orderBy("slot"))
    gaps = buckets.withColumn("resumed", next_quote_time).withColumn(
        "gap_end", coalesce("resumed", history_end)
    )
    return gaps.select(
        *SERIES,
        "gap_start",
        "gap_end",
        (unix_seconds("gap_end") - unix_seconds("gap_start")).alias("gap_seconds"),
        col("resumed").isNull().alias("still_silent"),
    ).filter(col("gap_seconds") > threshold)


def unchanged_runs(quotes: DataFrame) -> DataFrame:
    """Run-length encode the prices of each series, using null-safe equality.

    Runs are first found within time blocks. Only a block's first and last runs can cross its
    boundaries, so only those need merging in the series window.
    """
    block_runs = _find_runs_within_blocks(
        with_time_blocks(quotes.select(*KEY, "price"))
    )
    at_boundary = col("opens_block") | col("replaced_at").isNull()
    merged = _merge_adjacent_runs(block_runs.filter(at_boundary))
    return merged.unionByName(block_runs.filter(~at_boundary).select(*merged.columns))


def _find_runs_within_blocks(quotes: DataFrame) -> DataFrame:
    window = Window.partitionBy(*SERIES, BLOCK).orderBy("event_time")
    numbered = quotes.withColumns(
        {
            "position": row_number().over(window),
            "block_start": first("event_time").over(window),
            "replaced_at": lead("event_time").over(window),
            "next_price": lead("price").over(window),
        }
    )
    run_ends = numbered.filter(
        col("replaced_at").isNull() | ~col("price").eqNullSafe(col("next_price"))
    )
    prev_replaced_at = lag("replaced_at").over(window)
    return run_ends.select(
        *SERIES,
        coalesce(prev_replaced_at, "block_start").alias("run_start"),
        col("event_time").alias("run_end"),
        "price",
        (col("position") - lag("position", 1, 0).over(window))
        .cast("long")
        .alias("quote_count"),
        "replaced_at",
        prev_replaced_at.isNull().alias("opens_block"),
    )


def _merge_adjacent_runs(block_runs: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES).orderBy("run_start")
    continues_run = col("opens_block") & col("price").eqNullSafe(
        lag("price").over(series_window)
    )
    flagged = block_runs.withColumns(
        {
            "starts_run": ~continues_run,
            "replaced_at": coalesce(
                "replaced_at", lead("run_start").over(series_window)
            ),
        }
    )
    return (
        flagged.withColumn("run_no", count_if("starts_run").over(series_window))
        .groupBy(*SERIES, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.max("price").alias("price"),
            F.sum("quote_count").alias("quote_count"),
            max_by("replaced_at", "run_end").alias("replaced_at"),
        )
        .drop("run_no")
    )


def spikes(
    quotes: DataFrame, radius: int = 5, min_neighbours: int = 4, factor: int = 2
) -> DataFrame:
    """Find quotes whose price is more than `factor` times above or below their neighbours' median.

    Only positive prices are considered. A quote's neighbours are the `radius` quotes before and
    after it in its series.
    """
    blocks = with_time_blocks(filter_positive_prices(quotes).select(*KEY, "price"))
    with_neighbours = with_neighbour_values(
        blocks, SERIES, "event_time", "price", radius
    )
    price, median = col("price"), col("median_price")
    # The min and max bound the median, so they filter out most quotes without sorting.
    candidates = with_neighbours.filter(
        (price > array_min("surroundings") * factor)
        | (price * factor < array_max("surroundings"))
    )
    ranked = with_column_evaluated_once(
        candidates, "ranked", sort_array(array_compact("surroundings"))
    )
    count = size("ranked")
    lower, upper = (get("ranked", shiftright(end, 1)) for end in (count - 1, count))
    return ranked.select(
        *KEY,
        price,
        ((lower + upper) * Decimal("0.5")).cast("decimal(21,7)").alias("median_price"),
        count.cast("long").alias("neighbours"),
    ).filter(
        (col("neighbours") >= min_neighbours)
        & ((price > median * factor) | (price * factor < median))
    )
