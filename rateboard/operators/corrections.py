"""Correction rules that overwrite stored prices without adding or removing rows.

A rule that sets a price records its name in `correction`, even if the value is unchanged. Copying a
price also copies its text, and the overwritten text is preserved in `offered_text`.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    first,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import DOLLAR_CODE
from rateboard.functions.numbers import to_number
from rateboard.functions.pricing import BUY, SELL, select_by_side
from rateboard.functions.times import utc_date
from rateboard.operators.keyed import last_per_key, split_by_bloom_filter, update_from
from rateboard.operators.quotes import KEY

# Maps each alias to the code it takes its prices from. A source must not itself be an alias.
ALIASES = MappingProxyType({"USDIRRt": DOLLAR_CODE})

CORRECTION_ALIAS = "alias"
CORRECTION_MIRROR = "mirror"
CORRECTION_RESTATED = "restated"


def _is_copied() -> Column:
    return col("correction").isin(CORRECTION_ALIAS, CORRECTION_MIRROR)


def _price_text() -> Column:
    return coalesce("price_text", col("price").cast("string"))


def _with_offered_text(quotes: DataFrame) -> DataFrame:
    """Populate `offered_text` for every quote, including those stored without price text."""
    quotes = quotes.withColumn("price_text", _price_text())
    if "correction" not in quotes.columns:
        defaults = {
            "correction": lit(None).cast("string"),
            "offered_text": col("price_text"),
        }
        return quotes.withColumns(defaults)
    original_text = when(_is_copied(), col("offered_text")).otherwise(col("price_text"))
    return quotes.withColumn("offered_text", original_text)


def _with_price_from_text(quotes: DataFrame) -> DataFrame:
    overwritten = when(_is_copied(), col("offered_text"))
    return quotes.withColumns(
        {"price": to_number(col("price_text")), "offered_text": overwritten}
    )


def resolve_alias(code: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """Resolve an alias to its source, leaving other codes unchanged."""
    return coalesce(
        *(when(code == alias, source) for alias, source in aliases.items()), code
    )


def expand_aliases(df: DataFrame, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """Return one copy of each source row per alias, with `code` set to that alias."""
    codes = array(
        *(when(col("code") == source, alias) for alias, source in aliases.items())
    )
    sources = df.filter(col("code").isin(*aliases.values()))
    return sources.withColumn(
        "code", explode(array_compact(codes.cast("array<string>")))
    )


def copy_alias_prices(
    quotes: DataFrame, aliases: Mapping[str, str] = ALIASES
) -> DataFrame:
    """Overwrite each alias's buy and sell prices with its source's, matching on side and time.

    Only alias and source rows are joined; all other rows pass through without a shuffle.
    """
    quotes = _with_offered_text(quotes)
    updates = expand_aliases(
        quotes.filter(col("side").isin(BUY, SELL)), aliases
    ).select(*KEY, "price_text", lit(CORRECTION_ALIAS).alias("correction"))
    is_alias = col("code").isin(*aliases)
    corrected = update_from(quotes.filter(is_alias), updates, KEY)
    return _with_price_from_text(quotes.filter(~is_alias).unionByName(corrected))


def repartition_by_time_range(
    quotes: DataFrame, aliases: Mapping[str, str] = ALIASES
) -> DataFrame:
    """Range-partition quotes so `correct_prices` and date-partitioned writes need no extra shuffle.

    The derived `quote_date` and `price` columns are dropped for the shuffle and then recomputed.
    """
    pruned = quotes.withColumn("price_text", _price_text()).drop("quote_date", "price")
    return pruned.repartitionByRange(
        "event_time", resolve_alias(col("code"), aliases)
    ).withColumns(
        {
            "quote_date": utc_date(col("event_time")),
            "price": to_number(col("price_text")),
        }
    )


def correct_prices(
    quotes: DataFrame, aliases: Mapping[str, str] = ALIASES
) -> DataFrame:
    """Apply post-load corrections: copy source prices to aliases, then sell prices to buys.

    Afterwards, the board's spread comes only from markups. The rules start from the original
    prices, so they are idempotent. They share one shuffle, with each window partition holding the
    buy and sell quotes of one source and its aliases at one timestamp.
    """
    reverted = {
        "price_text": col("offered_text"),
        "correction": when(~_is_copied(), CORRECTION_RESTATED),
    }
    return _apply_rules(_with_offered_text(quotes).withColumns(reverted), aliases)


def _apply_rules(quotes: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    code, side = col("code"), col("side")
    nonstandard_side = when(~side.isin(BUY, SELL), side)
    partition_spec = Window.partitionBy(
        "event_time", resolve_alias(code, aliases), nonstandard_side
    )
    window = partition_spec.orderBy(code, side)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_alias = code.isin(*aliases)

    def get_source_quote(quote_side: str) -> Column:
        quote = when(~is_alias & (side == quote_side), struct("price_text"))
        return first(quote, ignorenulls=True).over(unbounded_window)

    has_sell = lead(code).over(window) == code
    lookup_side = when(has_sell, SELL).otherwise(side)
    source = when(
        is_alias,
        select_by_side(lookup_side, get_source_quote(BUY), get_source_quote(SELL)),
    )

    def select_by_rule(
        alias_value: Column | str, mirror_value: Column | str, default_column: str
    ) -> Column:
        corrected = when(source.isNotNull(), alias_value).when(has_sell, mirror_value)
        return corrected.otherwise(col(default_column))

    price_text = select_by_rule(
        source["price_text"], lead("price_text").over(window), "price_text"
    )
    rule = select_by_rule(CORRECTION_ALIAS, CORRECTION_MIRROR, "correction")
    return _with_price_from_text(
        quotes.withColumns({"price_text": price_text, "correction": rule})
    )


def mirror_sells(quotes: DataFrame) -> DataFrame:
    """Overwrite each buy price with the sell price for the same code and time, even if null."""
    return _apply_rules(_with_offered_text(quotes), aliases={})


def get_restated_quotes(quotes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return quotes whose latest arrival has a different price, updated to that price."""
    latest = last_per_key(
        arrivals.select(*KEY, "arrival_id", "price_text"), KEY, ["arrival_id"]
    )
    restated_price = to_number(col("price_text"))
    candidates = split_by_bloom_filter(quotes, arrivals, KEY).suspects
    return (
        candidates.drop("price_text", "offered_text")
        .join(latest.drop("arrival_id").hint("merge"), KEY)
        .filter(~col("price").eqNullSafe(restated_price))
        .withColumns({"price": restated_price, "correction": lit(CORRECTION_RESTATED)})
    )
