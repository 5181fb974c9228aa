"""Display boards with rounded or manually set prices, either flat or nested by instrument."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    explode_outer,
    lit,
    min_by,
    sort_array,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions import pricing
from rateboard.functions.codes import category, slug
from rateboard.functions.pricing import (
    BUY,
    SELL,
    display_price,
    select_by_side,
    add_markup,
)
from rateboard.functions.times import format_feed_time, timestamp_literal
from rateboard.operators.keyed import build_bitmap_filter
from rateboard.operators.markups import with_markup_skewed, compute_markup_totals
from rateboard.operators.quotes import KEY, SERIES, latest_n_per_group
from rateboard.operators.sides import expand_sides
from rateboard.session import materialize


def display_history(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Compute the marked-up price of every quote and the display price of buy and sell quotes."""
    marked_up = with_markup_skewed(quotes, markups).select(
        *KEY, add_markup(col("price"), col("markup")).alias("marked_price")
    )
    rounded_price = display_price(col("code"), col("marked_price"))
    return marked_up.withColumn(
        "display_price", when(col("side").isin(BUY, SELL), rounded_price)
    )


def display_board(
    quotes: DataFrame, markups: DataFrame, latest_quotes: DataFrame | None = None
) -> DataFrame:
    """Build the board of rounded prices, with their change direction and percentage.

    A code's current timestamps come from its latest buy and sell quotes, and its previous
    timestamps from the second latest. If the sides' timestamps differ, there are two of each, and
    every combination produces one row per side in use. Callers with a cheaper way to get the two
    latest quotes per series and their `recency` can pass them as `latest_quotes`.
    """
    if latest_quotes is None:
        latest_quotes = latest_n_per_group(quotes, SERIES, 2)
    latest_quotes = materialize(latest_quotes.select(*KEY, "price", "recency"))
    snapshots = _get_board_snapshots(quotes, latest_quotes).join(
        compute_markup_totals(markups), "code", "left"
    )
    marked_prices = [
        add_markup(col(f"current.{side}"), col(f"total_{side}")) for side in (BUY, SELL)
    ]
    prev_prices = [col(f"previous.{side}") for side in (BUY, SELL)]
    marked_price = select_by_side(col("side"), *marked_prices)
    prev_price = select_by_side(col("side"), *prev_prices)
    return expand_sides(snapshots, latest_quotes).select(
        *SERIES,
        col("current.event_time").alias("event_time"),
        col("previous.event_time").alias("prev_time"),
        display_price(col("code"), marked_price).alias("final_price"),
        pricing.change_direction(*marked_prices, *prev_prices).alias(
            "change_direction"
        ),
        pricing.change_percentage(marked_price, prev_price).alias("change_percentage"),
    )


def _get_other_side_quotes(quotes: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Return opposite-side quotes that share a timestamp with `latest_quotes` but are not in it.

    Such a quote must be older than the second latest quote on its own side. Few qualify, so the
    history is prefiltered with a bitmap filter before the join.
    """
    other_side = select_by_side(col("side"), lit(SELL), lit(BUY))

    def second_latest_time(side: str) -> Column:
        event_time = when(
            (col("side") == side) & (col("recency") == 2), col("event_time")
        )
        return F.max(event_time).over(Window.partitionBy("code"))

    cutoff_time = select_by_side(
        other_side, second_latest_time(BUY), second_latest_time(SELL)
    )
    lookup_keys = materialize(
        latest_quotes.withColumn("horizon", cutoff_time)
        .filter(col("event_time") < col("horizon"))
        .select("code", other_side.alias("side"), "event_time", "recency")
    )
    return (
        quotes.select(*KEY, "price")
        .filter(build_bitmap_filter(lookup_keys, KEY))
        .join(lookup_keys, KEY)
    )


def _get_board_snapshots(quotes: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Pair each code's `current` and `previous` snapshots of timestamp, buy and sell price."""
    latest_quotes = latest_quotes.filter(col("side").isin(BUY, SELL))
    side_prices = (
        F.max(when(col("side") == side, col("price"))).alias(side)
        for side in (BUY, SELL)
    )
    prices = (
        latest_quotes.unionByName(_get_other_side_quotes(quotes, latest_quotes))
        .groupBy("code", "event_time")
        .agg(
            *side_prices,
            F.min("recency").alias("first_rank"),
            F.max("recency").alias("last_rank"),
        )
    )

    def collect_snapshots(condition: Column) -> Column:
        return collect_list(when(condition, struct("event_time", BUY, SELL)))

    # Each list has at most two elements.
    snapshots = prices.groupBy("code").agg(
        collect_snapshots(col("first_rank") == 1).alias("current"),
        collect_snapshots(col("last_rank") == 2).alias("previous"),
    )
    return snapshots.withColumn("current", explode("current")).withColumn(
        "previous", explode_outer("previous")
    )


def nest_display_board(board: DataFrame) -> DataFrame:
    """Aggregate the output of `display_board` into one nested record per instrument.

    The timestamp and change come from the latest row. Each side uses its latest non-null price.
    """
    time_desc, prev_time_desc = (
        -unix_seconds(name) for name in ("event_time", "prev_time")
    )
    ranked = board.withColumn("rank", struct(time_desc, "side", prev_time_desc))
    header = struct("rank", "event_time", "change_direction", "change_percentage")
    rank_if_priced = when(col("final_price").isNotNull(), col("rank"))
    latest_per_side = ranked.groupBy(*SERIES).agg(
        F.min(header).alias("heading"),
        min_by("final_price", rank_if_priced).alias("price"),
    )
    instruments = latest_per_side.groupBy("code").agg(
        F.min("heading").alias("heading"), _collect_prices()
    )
    return _format_nested_board(
        instruments,
        col("heading.event_time"),
        col("heading.change_direction"),
        col("heading.change_percentage"),
    )


def build_manual_board(markups: DataFrame, now: datetime) -> DataFrame:
    """Build a nested board that uses each markup as the full price, timestamped with `now`."""
    instruments = (
        markups.withColumnRenamed("markup", "price")
        .groupBy("code")
        .agg(_collect_prices())
    )
    return _format_nested_board(
        instruments, timestamp_literal(now), lit("no change"), lit(0)
    )


def _collect_prices() -> Column:
    return sort_array(collect_list(struct("side", "price"))).alias("prices")


def _format_nested_board(
    instruments: DataFrame, updated_at: Column, direction: Column, change_pct: Column
) -> DataFrame:
    return instruments.select(
        "code",
        category(col("code")).alias("category"),
        slug(col("code")).alias("slug"),
        format_feed_time(updated_at).alias("last_update"),
        direction.alias("change_direction"),
        change_pct.cast("decimal(25,2)").alias("change_percentage"),
        "prices",
    )
