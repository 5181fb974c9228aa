"""Parsing and classification of instrument codes. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, lower, right, when

# The local currency, the suffix of gold codes, and the market's benchmark instrument.
LOCAL_CURRENCY = "IRR"
GOLD_SUFFIX = "AYAR"
DOLLAR_CODE = "USDIRR"

CATEGORIES = ("assets", "gold", "parity")


def category(code: Column, local: str = LOCAL_CURRENCY) -> Column:
    """Return the code's category on a nested board: assets, gold or parity."""
    assets, gold, parity = CATEGORIES
    return (
        when(code.endswith(local), assets)
        .when(code.endswith(GOLD_SUFFIX), gold)
        .otherwise(parity)
    )


def is_local(code: Column, local: str = LOCAL_CURRENCY) -> Column:
    """Check whether the code contains the local currency anywhere, as in the alias USDIRRt."""
    return code.contains(local)


def board_name(code: Column, local: str = LOCAL_CURRENCY) -> Column:
    """Return the flat board that the code belongs to: price or parity."""
    return when(is_local(code, local), "price").otherwise("parity")


def slug(code: Column, local: str = LOCAL_CURRENCY) -> Column:
    """Return an asset's slug, such as usd for USDIRR, or null for non-asset codes."""
    return when(code.endswith(local), lower(left(code, length(code) - len(local))))


def is_pair(code: Column) -> Column:
    """Check whether the code is a currency pair."""
    return code.rlike(r"\A[A-Z]{6,}+\z") & ~code.endswith(GOLD_SUFFIX)


def base_currency(pair: Column) -> Column:
    """Return the base currency of a pair, such as USD for USDIRR."""
    return left(pair, length(pair) - 3)


def counter_currency(pair: Column) -> Column:
    """Return the counter (quote) currency of a pair, such as IRR for USDIRR."""
    return right(pair, lit(3))
