"""Current and historical flat boards, with one marked-up price per code and side."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    min_by,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions import pricing
from rateboard.functions.codes import LOCAL_CURRENCY, board_name, is_local
from rateboard.functions.numbers import or_zero, to_number
from rateboard.functions.pricing import BOARD_PRICE_TYPE, BUY, SELL, add_markup
from rateboard.functions.times import timestamp_literal
from rateboard.operators.markups import with_markup_skewed, upsert_markups, with_markup
from rateboard.operators.quotes import (
    KEY,
    SERIES,
    get_latest_quotes,
    get_latest_with_previous,
    latest_n_per_group,
    with_previous_quote,
)

METRIC_COLUMNS = ("event_time", "final_price", "change_ratio")
BOARD_COLUMNS = (*SERIES, "board", *METRIC_COLUMNS)


def with_board_metrics(df: DataFrame, markups: DataFrame) -> DataFrame:
    """Add `final_price` and `change_ratio` to a DataFrame with `price` and `prev_price` columns."""
    return with_markup(df, markups).withColumns(
        {
            "final_price": add_markup(col("price"), col("markup")),
            "change_ratio": pricing.change_ratio(col("price"), col("prev_price")),
        }
    )


def build_board_states(
    quotes: DataFrame, markups: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Return the rows of `build_boards`, including each series' latest and previous quotes."""
    metrics = with_board_metrics(get_latest_with_previous(quotes), markups)
    return metrics.withColumn("board", board_name(col("code"), local_currency))


def board_states_to_quotes(states: DataFrame) -> DataFrame:
    """Convert the output of `build_board_states` back into one or two quotes per series."""
    previous = struct(
        col("prev_time").alias("event_time"), col("prev_price").alias("price")
    )
    quotes = states.select(
        *SERIES, inline(array(struct("event_time", "price"), previous))
    )
    return quotes.filter(col("event_time").isNotNull())


def build_boards(
    quotes: DataFrame, markups: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Return the latest marked-up price, change ratio and board name for each series."""
    return build_board_states(quotes, markups, local_currency).select(*BOARD_COLUMNS)


def diff_boards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the series that were added, changed or removed, with their new metrics."""
    old = before.select(*SERIES, "board", struct(*METRIC_COLUMNS).alias("old"))
    new = after.select(*SERIES, "board", struct(*METRIC_COLUMNS).alias("new"))
    change_kind = when(col("old").isNull(), "added").when(
        col("new").isNull(), "removed"
    )
    return (
        old.join(new, [*SERIES, "board"], "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *SERIES,
            change_kind.otherwise("changed").alias("change_kind"),
            "board",
            "new.*",
        )
    )


def build_price_board(
    quotes: DataFrame, markups: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Build the price board from codes that include the local currency."""
    board_filter = is_local(col("code"), local_currency)
    return build_boards(
        quotes.filter(board_filter), markups.filter(board_filter), local_currency
    )


def build_parity_board(
    quotes: DataFrame, markups: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Build the parity board from codes without the local currency (cross rates and gold)."""
    board_filter = ~is_local(col("code"), local_currency)
    return build_boards(
        quotes.filter(board_filter), markups.filter(board_filter), local_currency
    )


def build_boards_in_text_order(history: DataFrame, markups: DataFrame) -> DataFrame:
    """Build both boards from the string-typed history, emulating a store that sorts times as text.

    Rows with invalid timestamps are included, and 31 January sorts after 1 February.
    """
    latest = get_latest_with_previous(history, time="last_update")
    parsed = latest.withColumns(
        {name: to_number(col(name)) for name in ("price", "prev_price")}
    )
    return with_board_metrics(parsed, markups).select(
        *SERIES,
        board_name(col("code")).alias("board"),
        "last_update",
        "final_price",
        "change_ratio",
    )


def preview_repricing(
    quotes: DataFrame, markups: DataFrame, updates: DataFrame
) -> DataFrame:
    """Preview which board prices the requested markup `updates` would change, and by how much."""
    new_markups = upsert_markups(markups, updates).select(
        *SERIES, col("markup").alias("new_markup")
    )
    changes = with_markup(new_markups, markups).filter(
        col("new_markup") != or_zero(col("markup"))
    )
    latest = get_latest_quotes(quotes).filter(col("price").isNotNull())
    return latest.join(changes, SERIES).select(
        *SERIES,
        add_markup(col("price"), col("markup")).alias("old_price"),
        add_markup(col("price"), col("new_markup")).alias("new_price"),
        (col("new_markup") - or_zero(col("markup")))
        .cast(BOARD_PRICE_TYPE)
        .alias("difference"),
    )


def build_point_in_time_board(
    quotes: DataFrame,
    arrivals: DataFrame,
    markups: DataFrame,
    updates: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Reconstruct the board prices at `as_of`, using only rows received by that time.

    For duplicate keys, the stored quote takes precedence, followed by the earliest arrival.
    """
    is_received, is_quoted = (
        col(name) <= timestamp_literal(as_of) for name in ("received_at", "event_time")
    )
    incoming = arrivals.filter(is_received & is_quoted).select(
        *KEY, "price", "arrival_id"
    )
    combined = get_latest_quotes(quotes.filter(is_quoted)).unionByName(
        incoming, allowMissingColumns=True
    )
    precedence = struct(-unix_seconds("event_time"), "arrival_id")
    latest = combined.groupBy(*SERIES).agg(
        F.max("event_time").alias("event_time"),
        min_by("price", precedence).alias("price"),
    )
    return with_markup(
        latest, upsert_markups(markups, updates.filter(is_received))
    ).select(
        *KEY,
        "price",
        or_zero(col("markup")).alias("markup"),
        add_markup(col("price"), col("markup")).alias("final_price"),
    )


def build_closing_boards(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Return end-of-day board snapshots for every day from each series' first quote to its last.

    Only the last two quotes of a day are needed, so a series window has at most two rows per day.
    """
    last_two = latest_n_per_group(quotes, [*SERIES, "quote_date"], 2)
    series_window = Window.partitionBy(*SERIES).orderBy("event_time")
    valid_through = date_sub(lead("quote_date").over(series_window), 1)
    closes = last_two.withColumns(
        {
            "prev_price": lag("price").over(series_window),
            "last_day": coalesce(valid_through, "quote_date"),
        }
    ).filter(col("recency") == 1)
    return with_board_metrics(closes, markups).select(
        *SERIES,
        explode(sequence("quote_date", "last_day")).alias("board_date"),
        "event_time",
        "final_price",
        "change_ratio",
    )


def find_crossed_prices(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Find instruments whose marked-up buy price exceeds their marked-up sell price."""
    latest = with_markup(
        get_latest_quotes(quotes.filter(col("side").isin(BUY, SELL))), markups
    )
    final_price = add_markup(col("price"), col("markup"))
    is_buy = col("side") == BUY
    is_sell = col("side") == SELL
    return (
        latest.groupBy("code")
        .agg(
            F.max(when(is_buy, col("event_time"))).alias("buy_time"),
            F.max(when(is_sell, col("event_time"))).alias("sell_time"),
            F.max(when(is_buy, final_price)).alias("final_buy"),
            F.max(when(is_sell, final_price)).alias("final_sell"),
        )
        .withColumn("loss", col("final_buy") - col("final_sell"))
        .filter(col("loss") > 0)
    )


def change_history(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Compute the change metrics that the boards showed for each quote while it was the latest."""
    price = col("price")
    prev_price = col("prev_price")
    final_price = add_markup(price, col("markup"))
    blocks = with_markup_skewed(quotes.select(*KEY, "price"), markups)
    return with_previous_quote(blocks, in_blocks=True).select(
        *KEY,
        price,
        prev_price,
        pricing.change_ratio(price, prev_price).alias("change_ratio"),
        pricing.change_percentage(final_price, prev_price).alias("change_percentage"),
    )
