"""Sessionize the stream of quote arrivals into the periods in which each instrument is quoted.

A session is stored as one row for each day on which it has quotes, and `read_sessions` merges these
rows. A batch therefore reads only the days of its own quotes, even for a session that never ends.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, unix_seconds
from pyspark.sql.functions import col

from rateboard.functions.times import MINUTE, time_bucket, utc_date
from rateboard.operators.keyed import filter_new_rows, semi_join
from rateboard.operators.quotes import parse_arrivals
from rateboard.session import cached, side_by_side
from rateboard.sources.store import Snapshot, Table, Transaction
from rateboard.streaming.runner import StreamJob

# An inactivity gap longer than this ends a session.
SESSION_GAP = 10 * MINUTE

CODE_DATE_KEY = ["code", "quote_date"]

SESSIONS = Table(
    "quote_sessions",
    "code string, session_start timestamp, session_end timestamp, arrivals bigint, quote_date date",
    key=("code", "session_start"),
    dated_by="quote_date",
)
COUNTED_ARRIVALS = Table(
    "session_arrivals",
    "arrival_id bigint, received_date date",
    key=("arrival_id",),
    dated_by="received_date",
)


def build_partial_sessions(arrivals: DataFrame) -> DataFrame:
    """Pre-aggregate arrivals to one session per code and ten-minute bucket, before any sorting."""
    return (
        arrivals.groupBy(
            *CODE_DATE_KEY, time_bucket(col("event_time"), SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("arrivals"),
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Merge the partial sessions of each group that overlap or are at most `SESSION_GAP` apart.

    A window partition has at most two rows per ten minutes, regardless of the number of quotes.
    """
    window = Window.partitionBy(*group_cols).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("session_start") - unix_seconds(prev_max_end)
    return (
        partial_sessions.withColumn("after_pause", gap_seconds > SESSION_GAP)
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(*group_cols, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("arrivals").alias("arrivals"),
        )
        .drop("session_no")
    )


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the stored sessions, merged into one row per session."""
    return merge_partial_sessions(snapshot.read(SESSIONS), ["code"])


def update_sessions(txn: Transaction, batch_df: DataFrame) -> None:
    """Add the batch's arrivals to the stored sessions, merging sessions that late rows connect."""
    arrivals = parse_arrivals(batch_df).select(
        "arrival_id",
        *CODE_DATE_KEY,
        "event_time",
        utc_date(col("received_at")).alias("received_date")
    )
    received_days, quote_days = arrivals.agg(
        *map(collect_set, ("received_date", "quote_date"))
    ).first()
    counted_arrivals = txn.read(COUNTED_ARRIVALS, received_days)
    new_arrivals = filter_new_rows(
        arrivals.distinct(), counted_arrivals, ["arrival_id"]
    )
    with cached(new_arrivals), side_by_side(batch_df.sparkSession) as submit:
        submit(txn.append, COUNTED_ARRIVALS, new_arrivals)
        partial_sessions = build_partial_sessions(new_arrivals)
        affected_sessions = semi_join(
            txn.read(SESSIONS, quote_days), partial_sessions, CODE_DATE_KEY
        )
        sessions = merge_partial_sessions(
            affected_sessions.unionByName(partial_sessions), CODE_DATE_KEY
        )
        txn.replace(SESSIONS, affected_sessions, sessions, quote_days)


SESSIONS_JOB = StreamJob("sessions", "quote_arrivals", update_sessions)
