"""Queries for flat, nested, manual, point-in-time and preview price boards."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rateboard.jobs.publish import publish_board, publish_nested_board
from rateboard.jobs.refresh import refresh
from rateboard.jobs.setup import import_history, import_markups
from rateboard.operators import boards, display
from rateboard.operators.markups import parse_request_items
from rateboard.operators.quotes import get_latest_with_previous
from rateboard.plans.scratch import create_empty_store
from rateboard.session import new_work_path
from rateboard.sources.inputs import Inputs

BOARD_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2024, 2, 24, 12, tzinfo=UTC)


def price_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest marked-up price and its change for every code that contains IRR."""
    inputs = Inputs(spark, data_dir)
    board = boards.build_price_board(inputs.newest_quotes(), inputs.markups())
    return publish_board(board, output_dir or new_work_path(spark, "price-board"))


def parity_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest marked-up price and its change for cross rates and gold."""
    inputs = Inputs(spark, data_dir)
    board = boards.build_parity_board(inputs.newest_quotes(), inputs.markups())
    return publish_board(board, output_dir or new_work_path(spark, "parity-board"))


def text_order_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both boards with timestamps sorted as strings, to compare with the legacy system."""
    inputs = Inputs(spark, data_dir)
    return boards.build_boards_in_text_order(
        inputs.table("quote_history"), inputs.markups()
    )


def manual_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BOARD_TIME,
) -> DataFrame:
    """Publish the nested board that uses each markup as the full price."""
    board = display.build_manual_board(Inputs(spark, data_dir).markups(), now)
    return publish_nested_board(
        board, output_dir or new_work_path(spark, "manual-board")
    )


def rounded_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the display board: rounded prices with the direction and percentage of their change."""
    inputs = Inputs(spark, data_dir)
    return display.display_board(
        inputs.quotes(), inputs.markups(), inputs.newest_quotes()
    )


def rounded_board_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the display board with one record per instrument, under assets, gold and parity."""
    board = display.nest_display_board(rounded_board(spark, data_dir))
    return publish_nested_board(
        board, output_dir or new_work_path(spark, "display-board")
    )


def latest_two_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest quotes per series, from which the boards are built."""
    return get_latest_with_previous(Inputs(spark, data_dir).newest_quotes())


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the polls, clean up the history, apply the markup requests and publish both boards."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_history(store, inputs.history(), correct=True)
    import_markups(store, inputs.table("markups"))
    polls = inputs.table("feed_polls")
    requests = inputs.table("markup_requests")
    return refresh(
        store,
        polls,
        requests,
        output_dir or new_work_path(spark, "boards"),
        run_id="first",
    )


def board_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which board prices the pending markup requests would change, and by how much."""
    inputs = Inputs(spark, data_dir)
    items = parse_request_items(inputs.table("markup_requests"))
    return boards.preview_repricing(inputs.quotes(), inputs.markups(), items)


def board_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild point-in-time marked-up prices using only the data received by `as_of`."""
    inputs = Inputs(spark, data_dir)
    items = parse_request_items(inputs.table("markup_requests"))
    return boards.build_point_in_time_board(
        inputs.quotes(), inputs.arrivals(), inputs.markups(), items, as_of
    )


def daily_closing_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day boards, forward-filling prices over days without quotes."""
    inputs = Inputs(spark, data_dir)
    return boards.build_closing_boards(inputs.quotes(), inputs.markups())


def crossed_board_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments with crossed board prices, where the dealer would lose on a round trip."""
    inputs = Inputs(spark, data_dir)
    return boards.find_crossed_prices(inputs.quotes(), inputs.markups())


def display_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the full history with the stored markups and the display rounding."""
    inputs = Inputs(spark, data_dir)
    return display.display_history(inputs.quotes(), inputs.markups())


def quote_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both boards' change metrics for every quote, relative to the previous quote."""
    inputs = Inputs(spark, data_dir)
    return boards.change_history(inputs.quotes(), inputs.markups())
