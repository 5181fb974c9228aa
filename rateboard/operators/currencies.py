"""Currency pair graph analysis: implied prices, connected components and rate inconsistencies."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    stack,
    unix_seconds,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import (
    LOCAL_CURRENCY,
    base_currency,
    counter_currency,
    is_local,
    is_pair,
)
from rateboard.functions.pricing import BUY, SELL
from rateboard.functions.times import DAY
from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.graphs import connected_components, find_triangles
from rateboard.operators.keyed import first_per_key, anti_join
from rateboard.operators.ordering import (
    preceding_max,
    last_non_null,
    look_back,
    tick,
    with_time_blocks,
)
from rateboard.operators.quotes import get_latest_quotes, filter_positive_prices
from rateboard.operators.salting import (
    SALT,
    join_salted_aggregates,
    salted,
    aggregate_salted,
    with_group_aggregates,
)
from rateboard.session import materialize
from rateboard.sources.literals import literal_table

MIN_GAIN = 1.001


def _with_currencies(pairs: DataFrame) -> DataFrame:
    code = col("code")
    return pairs.withColumns(
        {"base": base_currency(code), "counter": counter_currency(code)}
    )


def _get_latest_pair_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest positive quote per pair and side, with its base and counter currencies."""
    latest = with_column_evaluated_once(
        get_latest_quotes(filter_positive_prices(quotes)),
        "is_pair",
        is_pair(col("code")),
    )
    return _with_currencies(latest.filter("is_pair"))


def group_connected_currencies(
    quotes: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Find the connected components of quoted pairs and flag the one with the local currency."""
    edges = _get_latest_pair_quotes(quotes).select(
        col("base").alias("node"), col("counter").alias("other")
    )
    components = connected_components(edges).toDF("currency", "group_name")
    reachability_column = f"reaches_{local_currency.lower()}"
    return with_group_aggregates(
        components,
        ["group_name"],
        count("*").alias("group_size"),
        bool_or(col("currency") == local_currency).alias(reachability_column),
    ).select("currency", "group_name", "group_size", reachability_column)


def compute_implied_prices(
    quotes: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Price each currency in the local currency along the shortest path of latest sell quotes.

    Runs a breadth-first search until no new currency is reached. Ties between paths of equal length
    are broken by the lexicographically smallest `via_currency`.
    """
    edges = salted(materialize(_build_conversion_edges(quotes)), "currency")
    salted_keys = materialize(aggregate_salted(edges, ["via_currency"]))
    root = literal_table(
        quotes.sparkSession, [(local_currency, 1.0)], ["currency", "value"]
    )
    levels = [
        root.withColumns({"via_currency": lit(None).cast("string"), "hops": lit(0)})
    ]
    while True:
        frontier = levels[-1].select(col("currency").alias("via_currency"), "value")
        paths = join_salted_aggregates(
            edges, frontier.join(salted_keys, "via_currency"), ["via_currency"]
        ).select(
            "currency", "via_currency", (col("worth") * col("value")).alias("value")
        )
        # Edges are bidirectional, so a hop can only revisit nodes in the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        candidates = first_per_key(paths, ["currency"], ["via_currency"])
        level = anti_join(candidates, visited, ["currency"]).withColumn(
            "hops", lit(len(levels))
        )
        level = materialize(level)
        if level.isEmpty():
            break
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select(
        "currency",
        col("hops").cast("long"),
        "via_currency",
        col("value").alias(f"{local_currency.lower()}_price"),
    )


def _build_conversion_edges(quotes: DataFrame) -> DataFrame:
    """Build both directed edges of each pair, with the rate from `currency` to `via_currency`."""
    pairs = _get_latest_pair_quotes(quotes.filter(col("side") == SELL)).filter(
        col("base") != col("counter")
    )
    price = col("price").cast("double")
    directions = stack(lit(2), "base", "counter", price, "counter", "base", 1 / price)
    edges = pairs.select("code", directions.alias("currency", "via_currency", "worth"))
    return first_per_key(edges, ["currency", "via_currency"], ["code"]).drop("code")


def find_arbitrage_cycles(quotes: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Find triangular arbitrage cycles whose product of exchange rates exceeds `min_gain`.

    A buy converts base to counter at its price; a sell converts counter to base at 1 / price.
    """
    pairs = _get_latest_pair_quotes(quotes.filter(col("side").isin(BUY, SELL)))
    price = col("price").cast("double")
    is_buy = col("side") == BUY
    rate = when(is_buy, price).otherwise(1 / price)
    is_ascending = is_buy == (col("base") < col("counter"))
    edges = (
        pairs.filter(col("base") != col("counter"))
        .groupBy(
            least("base", "counter").alias("node"),
            greatest("base", "counter").alias("other"),
        )
        .agg(
            F.max(when(is_ascending, rate)).alias("up"),
            F.max(when(~is_ascending, rate)).alias("down"),
        )
    )
    # For currencies a < b < c, the edges sort as ab, ac, bc.
    triangles = find_triangles(edges).select(sort_array("links").alias("links"))
    ab, ac, bc = (col("links")[index] for index in range(3))
    a, b, c = ab["node"], ab["other"], ac["other"]
    forward_cycle = (a, b, c, ab["up"] * bc["up"] * ac["down"])
    reverse_cycle = (a, c, b, ac["up"] * bc["down"] * ab["down"])
    cycles = triangles.select(
        stack(lit(2), *forward_cycle, *reverse_cycle).alias(
            "currency_a", "currency_b", "currency_c", "gain"
        )
    )
    # The tolerance stops floating-point error from letting a gain of exactly min_gain pass.
    return cycles.filter(col("gain") > min_gain * (1 + 1e-15))


def check_cross_rates(
    quotes: DataFrame, local_currency: str = LOCAL_CURRENCY
) -> DataFrame:
    """Compare each cross rate's sell quote with the rate implied by its currencies' local prices.

    A ratio of 1 means they agree. Local prices are valid for 24 hours.
    """

    def get_sell_quotes(condition: Column) -> DataFrame:
        pairs = filter_positive_prices(
            quotes.filter(condition & is_pair(col("code"))), SELL
        )
        return _with_currencies(pairs.select("code", "event_time", "price"))

    cross_rates = materialize(get_sell_quotes(~is_local(col("code"), local_currency)))
    local_prices = get_sell_quotes(col("code").endswith(local_currency)).select(
        col("base").alias("currency"), "event_time", "price"
    )
    currency = explode(array("base", "counter")).alias("currency")
    lookup_keys = salted(cross_rates, "code").select(currency, "event_time", SALT)
    prices = materialize(_prices_as_of(local_prices, lookup_keys))
    joined = cross_rates
    for leg in ("base", "counter"):
        leg_prices = prices.toDF(leg, "event_time", f"{leg}_price", SALT)
        joined = join_salted_aggregates(
            salted(joined, "code"), leg_prices, [leg, "event_time"]
        )
    cross_price, base_price, counter_price = (
        col(name).cast("double") for name in ("price", "base_price", "counter_price")
    )
    return joined.select(
        "code",
        "event_time",
        "price",
        "base_price",
        "counter_price",
        (cross_price * counter_price / base_price).alias("ratio"),
    )


def _prices_as_of(prices: DataFrame, wanted: DataFrame) -> DataFrame:
    """As-of join each currency and time in `wanted` to the latest price, with a 24-hour tolerance.

    Lookups are first deduplicated to one row per currency and second, regardless of how many cross
    rates reference the currency.
    """
    lookup_keys = aggregate_salted(wanted, ["currency", "event_time"])
    timeline = prices.unionByName(lookup_keys, allowMissingColumns=True)
    forward_filled = look_back(
        with_time_blocks(
            timeline.withColumn("tick", tick(after=col("price").isNull()))
        ),
        ["currency"],
        ["tick"],
        last_price=last_non_null(col("price")),
        quoted_at=preceding_max(when(col("price").isNotNull(), col("event_time"))),
    )
    age_seconds = unix_seconds("event_time") - unix_seconds("quoted_at")
    matched = forward_filled.filter(col("price").isNull() & (age_seconds <= DAY))
    return matched.select("currency", "event_time", "last_price", SALT)
