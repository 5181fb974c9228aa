"""Operations on markups (manually set amounts added to prices) and markup update requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    exists,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.documents import (
    json_string,
    parse_strict_json,
    quote_bare_numbers,
)
from rateboard.functions.numbers import or_zero, to_number
from rateboard.functions.pricing import BUY, SELL, add_markup
from rateboard.functions.times import time_bucket
from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.keyed import last_per_key
from rateboard.operators.ordering import (
    BLOCK,
    BLOCK_SECONDS,
    lag_value,
    last_non_null,
    look_ahead,
    look_back,
    with_range_blocks,
    total,
)
from rateboard.operators.quotes import SERIES
from rateboard.operators.salting import SALT, join_skewed
from rateboard.session import materialize

# Request body schema. `type` is the side; variant fields let validation distinguish "7" from 7.
REQUEST_SCHEMA = "array<struct<code: variant, type: variant, value: string>>"


def parse_markups(raw_markups: DataFrame) -> DataFrame:
    """Parse string markups as numbers. Non-numeric values become null and their rows are kept."""
    return raw_markups.select(*SERIES, to_number(col("markup")).alias("markup"))


def with_markup(df: DataFrame, markups: DataFrame) -> DataFrame:
    """Left join `markup` on code and side. Intended for inputs with few rows per series.

    The markups table grows with the number of instruments, so there is no broadcast hint.
    """
    return df.join(markups.select(*SERIES, "markup"), SERIES, "left")


def with_markup_skewed(quotes: DataFrame, markups: DataFrame) -> DataFrame:
    """Join markups like `with_markup`, for a full history that may be skewed towards one series.

    The markups table grows with the history, so both are shuffled once, regardless of size. The
    result is partitioned by series and `block`: one block per week for a hot series, and a single
    block for any other.
    """
    week = time_bucket(col("event_time"), BLOCK_SECONDS)
    joined = join_skewed(
        quotes, markups.select(*SERIES, "markup"), SERIES, week, "left"
    )
    return joined.withColumnRenamed(SALT, BLOCK)


def validate_markup_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their `items`, setting `reason` on rejected requests.

    Validation is all or nothing: a malformed body or one invalid item rejects the whole request.
    """
    body = parse_strict_json(quote_bare_numbers(col("body"), ["value"]), REQUEST_SCHEMA)

    def parse_item(item: Column) -> Column:
        return struct(
            json_string(item["code"]).alias("code"),
            json_string(item["type"]).alias("side"),
            to_number(item["value"]).alias("markup"),
        )

    def any_item_missing(field: str) -> Column:
        return exists("items", lambda item: item[field].isNull())

    reason = (
        when(col("items").isNull(), "the body is not a JSON list of objects")
        .when(any_item_missing("code"), "an item's code is not a string")
        .when(any_item_missing("side"), "an item's type is not a string")
        .when(any_item_missing("markup"), "an item's value is not a number")
    )
    parsed = with_column_evaluated_once(
        requests.distinct(), "items", transform(body, parse_item)
    )
    return parsed.withColumn("reason", reason)


def explode_accepted_items(validated_requests: DataFrame) -> DataFrame:
    """Return one row per item of the accepted requests, with its list index as `item_no`."""
    items = validated_requests.filter(col("reason").isNull()).select(
        "request_id", "received_at", posexplode("items").alias("item_no", "item")
    )
    return items.select("item.*", "request_id", "received_at", "item_no")


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, unchanged, with the rejection reason."""
    rejected = validated_requests.filter(col("reason").isNotNull())
    return rejected.select("request_id", "received_at", "body", "reason")


def parse_request_items(requests: DataFrame) -> DataFrame:
    """Return one row per item of the valid requests."""
    return explode_accepted_items(validate_markup_requests(requests))


def upsert_markups(markups: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert items into the markups, keeping the last item of the highest request_id per series.

    Existing rows are ranked by their own `request_id`, if any, so a late or replayed request
    never overwrites a newer one.
    """
    candidates = markups.unionByName(
        items.drop("received_at"), allowMissingColumns=True
    )
    latest_markups = last_per_key(candidates, SERIES, ["request_id", "item_no"])
    return latest_markups.select(*SERIES, "markup", "request_id")


def _side_total_columns() -> list[Column]:
    return [
        or_zero(F.max(when(col("side") == side, col("markup")))).alias(f"total_{side}")
        for side in (BUY, SELL)
    ]


def compute_markup_totals(markups: DataFrame) -> DataFrame:
    """Return each code's `total_buy` and `total_sell`, with 0 for a missing markup."""
    return markups.groupBy("code").agg(*_side_total_columns())


def group_markups_by_code(markups: DataFrame) -> DataFrame:
    """Return one record per code, with its per-side markups and its buy and sell totals."""
    sides = sort_array(collect_list(struct("side", "markup")))
    return markups.groupBy("code").agg(sides.alias("sides"), *_side_total_columns())


def build_markup_history(markups: DataFrame, items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each markup, with a validity period per version.

    An existing markup is the first version and has a null `valid_from`. A request creates a new
    version only if it changes the value.
    """
    order_cols = ["received_at", "request_id"]
    updates = last_per_key(items, [*SERIES, *order_cols], ["item_no"]).drop("item_no")
    timeline = updates.unionByName(markups, allowMissingColumns=True)
    with_previous = look_back(
        with_range_blocks(timeline, SERIES + order_cols),
        SERIES,
        order_cols,
        before=lag_value(col("markup")),
    )
    is_change = col("before").isNull() | (col("before") != col("markup"))
    changes = materialize(with_previous.filter(is_change).drop("before"))
    with_prior_count = look_back(changes, SERIES, order_cols, earlier=total(lit(1)))
    versions = look_ahead(
        with_prior_count, SERIES, order_cols, valid_to=lag_value(col("received_at"))
    )
    return versions.select(
        *SERIES,
        (or_zero(col("earlier")) + 1).alias("version_no"),
        "markup",
        col("received_at").alias("valid_from"),
        "valid_to",
        "request_id",
    )


def price_arrivals_as_of_receipt(
    arrivals: DataFrame, markups: DataFrame, items: DataFrame
) -> DataFrame:
    """Price each distinct arrival with the markup in effect when it was received.

    This as-of join unions existing markups, items and arrivals into one timeline per series, then
    forward-fills the markup. That avoids pairing each arrival with every update in its series.
    """
    # Nulls sort first, so existing markups come first and items precede simultaneous arrivals.
    order_cols = ["received_at", "arrival_id", "request_id", "item_no"]
    distinct_arrivals = arrivals.select(
        "arrival_id", "received_at", *SERIES, "price"
    ).distinct()
    markup_events = items.unionByName(
        markups.select(*SERIES, "markup"), allowMissingColumns=True
    )
    timeline = with_range_blocks(
        distinct_arrivals.unionByName(markup_events, allowMissingColumns=True),
        SERIES + order_cols,
    )
    forward_filled = look_back(
        timeline,
        SERIES,
        order_cols,
        in_force=last_non_null(col("markup")),
        set_by=last_non_null(col("request_id")),
    )
    return forward_filled.filter(col("arrival_id").isNotNull()).select(
        "arrival_id",
        *SERIES,
        "price",
        or_zero(col("in_force")).alias("markup"),
        col("set_by").alias("request_id"),
        add_markup(col("price"), col("in_force")).alias("final_price"),
    )
