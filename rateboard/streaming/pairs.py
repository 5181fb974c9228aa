"""Pair the buy and sell sides of a quote, which arrive as separate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, struct, unix_micros, when
from pyspark.sql.functions import col

from rateboard.functions.pricing import BUY, SELL
from rateboard.functions.times import MINUTE, time_bucket, utc_date
from rateboard.operators.keyed import filter_new_rows
from rateboard.operators.quotes import KEY, parse_arrivals
from rateboard.session import cached, side_by_side
from rateboard.sources.store import (
    Table,
    Transaction,
    collect_distinct_dates,
    with_adjacent_days,
)
from rateboard.streaming.runner import StreamJob

# Sides that were received further apart than this are not paired.
MAX_WAIT = 10 * MINUTE

SIDE_PAIRS = Table(
    "side_pairs",
    "buy_id bigint, sell_id bigint, code string, event_time timestamp, spread decimal(21,6)",
    key=("buy_id", "sell_id"),
)
PAIRED_ARRIVALS = Table(
    "pair_arrivals",
    "arrival_id bigint, received_at timestamp, received_date date, code string, side string, "
    "event_time timestamp, price decimal(20,6)",
    key=("arrival_id",),
    dated_by="received_date",
)


def find_new_pairs(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row for each buy/sell pair with at least one side in `new_df`.

    The join key includes a ten-minute bucket of `received_at`, so a row is compared only with
    rows in its own bucket and the two adjacent ones.
    """
    bucket = time_bucket(col("received_at"), MAX_WAIT)
    payload = struct("arrival_id", "price", unix_micros("received_at").alias("micros"))
    probe_df = new_df.select(
        "code",
        when(col("side") == BUY, SELL).otherwise(BUY).alias("side"),
        "event_time",
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        payload.alias("seeker"),
    )
    # When both sides are new, match only from the buy side to avoid duplicate pairs.
    candidates_df = stored_df.unionByName(new_df.filter(col("side") == SELL))
    matched_df = probe_df.join(
        candidates_df.select(*KEY, bucket.alias("slot"), payload.alias("partner")),
        [*KEY, "slot"],
    ).filter(
        F.abs(col("seeker.micros") - col("partner.micros")) <= MAX_WAIT * 1_000_000
    )
    buy, sell = (
        when(col("side") == side, col("partner")).otherwise(col("seeker"))
        for side in (BUY, SELL)
    )
    return matched_df.select(
        buy["arrival_id"].alias("buy_id"),
        sell["arrival_id"].alias("sell_id"),
        "code",
        "event_time",
        (sell["price"] - buy["price"]).alias("spread"),
    )


def append_pairs(txn: Transaction, batch_df: DataFrame) -> None:
    """Append the pairs that the batch completes, and store its rows to match in later batches."""
    arrivals = batch_df.withColumn("received_date", utc_date(col("received_at")))
    stored_df = txn.read(
        PAIRED_ARRIVALS,
        with_adjacent_days(collect_distinct_dates(arrivals, "received_date")),
    )
    buy_sell_df = arrivals.filter(col("side").isin(BUY, SELL)).distinct()
    new_df = parse_arrivals(
        filter_new_rows(buy_sell_df, stored_df, ["arrival_id"])
    ).select(*stored_df.columns)
    with cached(new_df), side_by_side(batch_df.sparkSession) as submit:
        submit(txn.append, PAIRED_ARRIVALS, new_df)
        submit(txn.append, SIDE_PAIRS, find_new_pairs(new_df, stored_df))


PAIRS_JOB = StreamJob("side-pairs", "quote_arrivals", append_pairs)
