"""Queries that list the instruments, series and most recent rows in a quote history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import board_name, category, slug
from rateboard.functions.numbers import or_zero
from rateboard.functions.times import format_feed_time
from rateboard.operators.ordering import (
    look_ahead,
    with_time_blocks,
    total,
    with_row_numbers,
)
from rateboard.operators.quotes import (
    KEY,
    SERIES,
    TEXT_KEY,
    newest_first,
    filter_valid_times,
)
from rateboard.operators.sides import expand_sides
from rateboard.session import materialize

RECENT_ROWS = 100


def get_instrument_codes(df: DataFrame) -> DataFrame:
    """Return the distinct instrument codes."""
    return df.select("code").distinct()


def get_recent_quotes(quotes: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the most recent quotes across the whole history."""
    return quotes.orderBy(*newest_first()).limit(limit)


def to_raw_rows(quotes: DataFrame) -> DataFrame:
    """Convert quotes back to their raw, string-typed rows."""
    last_update = format_feed_time(col("event_time")).alias("last_update")
    return quotes.select(*SERIES, last_update, col("price_text").alias("price"))


def get_recent_raw_rows(history: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the most recent raw rows unchanged, with a 1-based rank in `place`."""
    recent = get_recent_quotes(filter_valid_times(history), limit)
    sortable_row = struct(-unix_seconds("event_time"), *TEXT_KEY, "price")
    ranked = recent.select(
        posexplode(sort_array(collect_list(sortable_row))).alias("index", "row")
    )
    return ranked.select(
        *(f"row.{name}" for name in (*TEXT_KEY, "price")),
        (col("index") + 1).cast("long").alias("place"),
    )


def rank_by_recency(quotes: DataFrame) -> DataFrame:
    """Rank every quote, newest first, within its series and across the whole history."""
    ranked, total_rows = with_row_numbers(
        quotes.select(*KEY), newest_first(), "global_rank"
    )
    with_newer_count = look_ahead(
        with_time_blocks(ranked), SERIES, ["event_time"], newer=total(lit(1))
    )
    return with_newer_count.select(
        *KEY,
        (or_zero(col("newer")) + 1).alias("series_rank"),
        "global_rank",
        lit(total_rows).cast("long").alias("total_rows"),
    )


def compute_series_coverage(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """List every instrument with every side in use, showing missing series and missing markups."""
    series_stats = materialize(
        quotes.groupBy(*SERIES).agg(
            count("*").alias("quote_count"), F.max("event_time").alias("last_time")
        )
    )
    expected_series = expand_sides(get_instrument_codes(series_stats), series_stats)
    series_markups = markups.select(*SERIES, "markup", lit(True).alias("has_markup"))
    combined = expected_series.unionByName(
        series_stats, allowMissingColumns=True
    ).unionByName(series_markups, allowMissingColumns=True)
    return combined.groupBy(*SERIES).agg(
        or_zero(F.max("quote_count")).alias("quote_count"),
        F.max("last_time").alias("last_time"),
        (count("has_markup") > 0).alias("has_markup"),
        F.max("markup").alias("markup"),
    )


def describe_instruments(quotes: DataFrame) -> DataFrame:
    """Return each instrument's category, board, slug and quote activity statistics."""
    daily_stats = quotes.groupBy("code", "quote_date").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("quote_count"),
    )
    code = col("code")
    return daily_stats.groupBy(code).agg(
        category(code).alias("category"),
        board_name(code).alias("board"),
        slug(code).alias("slug"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("quote_count").alias("quote_count"),
        count("*").alias("active_days"),
    )
