"""Parse polls of the quote feed into quotes.

A payload is `{"meta": {"time": ...}, "data": {NAME: {"code", "alis", "satis", "tarih"}, ...}}`.
The members of `data` are its *entries*. The inner code, not NAME, identifies the instrument.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.documents import (
    json_type,
    parse_strict_json,
    quote_bare_numbers,
)
from rateboard.functions.numbers import or_zero, to_number
from rateboard.functions.pricing import BUY, SELL
from rateboard.functions.times import utc_date
from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.quotes import with_event_time

# Entry fields, in order: code, buy price, sell price and timestamp.
ENTRY_FIELDS = ("code", "alis", "satis", "tarih")
ENTRY_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in ENTRY_FIELDS)}>"
FEED_SCHEMA = "struct<meta: struct<time: string>, data: map<string, {entry}>>"

# Sentinel entry_no for a row that represents a whole poll.
POLL_LEVEL_ENTRY_NO = 0


def _parse_polls(polls: DataFrame, payload: Column, entry_schema: str) -> DataFrame:
    """Deduplicate polls and parse each into `data`, recording any parse error in `fault`."""
    document = parse_strict_json(payload, FEED_SCHEMA.format(entry=entry_schema))
    parse_error = (
        when(col("payload").isNull() | (col("payload") == ""), "no payload")
        .when(col("document").isNull(), "not a JSON document in the feed's shape")
        .when(col("document.meta.time").isNull(), "no meta.time")
        .when(col("document.data").isNull(), "no data")
    )
    parsed = with_column_evaluated_once(
        polls.distinct(), "document", document
    ).withColumn("fault", parse_error)
    return parsed.withColumn("data", when(col("fault").isNull(), col("document.data")))


def parse_feed_entries(polls: DataFrame) -> DataFrame:
    """Flatten polls into one row per entry, numbered from 1 in document order.

    Invalid records are retained so that quotes, rejects and counts can share a single parse. A poll
    without entries produces one row with entry_no 0; if it is malformed, that row holds the `fault`
    and the `payload`. Duplicate polls are removed. Prices remain strings.
    """
    parsed = _parse_polls(
        polls, quote_bare_numbers(col("payload"), ENTRY_FIELDS), ENTRY_SCHEMA
    )
    pruned = parsed.withColumn(
        "payload", when(col("fault").isNotNull(), col("payload"))
    )
    poll_cols = ["poll_id", "fetched_at", "fault", "payload"]
    exploded = pruned.select(
        *poll_cols, posexplode_outer("data").alias("index", "name", "entry")
    )
    entries = exploded.select(
        *poll_cols,
        coalesce(col("index") + 1, lit(POLL_LEVEL_ENTRY_NO))
        .cast("long")
        .alias("entry_no"),
        col("entry.code").alias("code"),
        col("entry.alis").alias(BUY),
        col("entry.satis").alias(SELL),
        col("entry.tarih").alias("last_update"),
    )
    return with_event_time(entries).withColumn(
        "quote_date", utc_date(col("event_time"))
    )


def filter_entries_with_code(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null code, even if the code is empty or the timestamp is invalid."""
    entries_with_code = entries.filter(col("code").isNotNull())
    prices = (to_number(col(side)).alias(side) for side in (BUY, SELL))
    return entries_with_code.select(
        "poll_id", "entry_no", "code", *prices, "last_update"
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null code and a valid timestamp."""
    valid_entries = entries.filter(
        col("code").isNotNull() & col("event_time").isNotNull()
    )
    return valid_entries.drop("fault", "payload", "last_update")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first valid entry per code and event time, with its poll ID and prices.

    Each entry is shuffled as a single struct that sorts by poll ID and entry number. The date is
    recomputed after the shuffle.
    """
    first_entry = F.min(struct("poll_id", "entry_no", BUY, SELL)).alias("first")
    deduplicated = (
        filter_valid_entries(entries).groupBy("code", "event_time").agg(first_entry)
    )
    quote_date = utc_date(col("event_time")).alias("quote_date")
    return deduplicated.select("code", "event_time", quote_date, "first.*").drop(
        "entry_no"
    )


def unpivot_sides(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into a buy quote and a sell quote, retaining null prices."""
    id_cols = [name for name in entries.columns if name not in (BUY, SELL)]
    quotes = entries.unpivot(id_cols, [BUY, SELL], "side", "price_text")
    return quotes.withColumn("price", to_number(col("price_text")))


def _has_invalid_time() -> Column:
    return col("code").isNotNull() & col("event_time").isNull()


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return malformed polls and entries that have a code but no valid timestamp.

    The raw text is included so that they can be repaired.
    """
    return entries.filter(col("fault").isNotNull() | _has_invalid_time()).select(
        "poll_id",
        "entry_no",
        "code",
        coalesce("payload", "last_update").alias("raw_text"),
        coalesce("fault", lit("no valid time")).alias("reason"),
    )


def compute_poll_stats(entries: DataFrame, inserted_quotes: DataFrame) -> DataFrame:
    """Compute ingestion statistics per poll from its entries and the quotes inserted from them."""
    entry_stats = entries.groupBy("poll_id").agg(
        bool_and(col("fault").isNull()).alias("readable"),
        F.max("entry_no").alias("entries"),
        count_if((col("entry_no") != POLL_LEVEL_ENTRY_NO) & col("code").isNull()).alias(
            "uncoded"
        ),
        count_if(_has_invalid_time()).alias("bad_times"),
    )
    insert_counts = inserted_quotes.groupBy("poll_id").agg(count("*").alias("inserted"))
    candidate_count = 2 * (col("entries") - col("uncoded") - col("bad_times"))
    return (
        entry_stats.join(insert_counts, "poll_id", "left")
        .withColumn("inserted", or_zero(col("inserted")))
        .withColumn("skipped", candidate_count - col("inserted"))
    )


def detect_schema_drift(polls: DataFrame) -> DataFrame:
    """List every field and JSON type that entries use, and when it was first and last seen."""
    parsed = _parse_polls(polls, col("payload"), "map<string, variant>")
    fields = parsed.select(
        "poll_id", "fetched_at", explode("data").alias("name", "entry")
    ).select("poll_id", "fetched_at", explode("entry").alias("field_name", "value"))
    return fields.groupBy("field_name", json_type(col("value")).alias("json_type")).agg(
        count("*").alias("entries"),
        count_distinct("poll_id").alias("polls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
