"""Board pricing formulas: markups, price change metrics and display rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

from rateboard.functions.numbers import divide_to_hundredths, or_zero

BUY = "buy"
SELL = "sell"

BOARD_PRICE_TYPE = "decimal(21,6)"

# Low-priced instruments whose display prices are rounded to multiples of 5 instead of 10.
BANDED_CODES = ("TRYIRR",)


def add_markup(price: Column, markup: Column) -> Column:
    """Add the markup to the price. A null markup counts as 0, and a null price stays null."""
    return (price + or_zero(markup)).cast(BOARD_PRICE_TYPE)


def select_by_side(side: Column, buy: Column, sell: Column) -> Column:
    """Return the buy or sell value according to `side`, or null for any other side."""
    return when(side == BUY, buy).when(side == SELL, sell)


def change_ratio(price: Column, previous: Column) -> Column:
    """Return the signed relative change for the flat boards, where 0.05 means a 5% increase.

    The result is null if `price` is null or `previous` is 0, and 0 if only `previous` is null.
    """
    is_first_price = price.isNotNull() & previous.isNull()
    return when(is_first_price, 0).otherwise(
        divide_to_hundredths(price - previous, previous)
    )


def change_percentage(final_price: Column, previous: Column) -> Column:
    """Return the display board's absolute change as a percentage of `previous`; 0 if undefined."""
    return or_zero(divide_to_hundredths(F.abs(final_price - previous) * 100, previous))


def change_direction(
    final_buy: Column, final_sell: Column, previous_buy: Column, previous_sell: Column
) -> Column:
    """Return the display board's change direction, shared by the buy and sell sides.

    A decrease on either side is 'positive'. Current prices include the markup but previous prices
    do not, so an unchanged price with a markup above 0 is 'negative'.
    """
    return (
        when((previous_buy > final_buy) | (previous_sell > final_sell), "positive")
        .when((previous_buy < final_buy) | (previous_sell < final_sell), "negative")
        .otherwise("no change")
    )


def round_to_step(price: Column, step: int = 10) -> Column:
    """Round to the nearest multiple of `step`, with ties away from zero."""
    return (F.round(price / step) * step).cast(BOARD_PRICE_TYPE)


def round_banded(price: Column) -> Column:
    """Round to end in 5 if the price modulo 10 is in [3, 7], else to the nearest multiple of 10.

    Negative prices are always floored to a multiple of 10.
    """
    floored = floor(price, -1)
    remainder = price - floored
    increment = (
        when((price < 0) | (remainder < 3), 0).when(remainder <= 7, 5).otherwise(10)
    )
    return (floored + increment).cast(BOARD_PRICE_TYPE)


def display_price(
    code: Column,
    final_price: Column,
    step: int = 10,
    banded_codes: Sequence[str] = BANDED_CODES,
) -> Column:
    """Round a marked-up price for the display board."""
    return when(code.isin(*banded_codes), round_banded(final_price)).otherwise(
        round_to_step(final_price, step)
    )
