"""Ingest feed polls into the history table.

The poll log tracks processed polls, so polls may arrive late, duplicated or out of order. The
resulting history is the same as loading them all in one batch, regardless of partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    bool_or,
    collect_set,
    count,
    lit,
    row_number,
    when,
)
from pyspark.sql.functions import col

from rateboard.functions.numbers import to_number
from rateboard.functions.times import utc_date
from rateboard.operators import feed
from rateboard.operators.corrections import (
    correct_prices,
    repartition_by_time_range,
    resolve_alias,
)
from rateboard.operators.keyed import split_by_bloom_filter, anti_join
from rateboard.session import cached, materialize, scratch_scope, side_by_side
from rateboard.sources.store import Store, Transaction, collect_distinct_dates
from rateboard.sources.tables import HISTORY, POLL_LOG, REJECTED_FEED, REJECTED_FILES

# Run marker recorded once a store's full history has been corrected.
FIRST_CORRECTION = "first correction"


def merge_polls(txn: Transaction, polls: DataFrame, correct: bool = True) -> None:
    """Merge unprocessed polls, record them in the poll log, and quarantine invalid entries.

    The first quote per key wins, ordered by poll and then entry, so a late-arriving poll overrides
    one with a higher id. Only quotes sharing a timestamp and instrument with an accepted incoming
    quote are corrected, and a stored segment is rewritten only if one of its rows changes.
    """
    with cached(feed.parse_feed_entries(_filter_pending_polls(txn, polls))) as entries:
        entry_count, dates = entries.agg(count("*"), collect_set("quote_date")).first()
        if not entry_count:
            return
        incoming = feed.unpivot_sides(feed.deduplicate_entries(entries))
        existing = txn.read(HISTORY, dates)
        if txn.segments(HISTORY, dates):
            existing = _prefilter_related_quotes(
                existing, feed.filter_valid_entries(entries)
            )
        quotes = _union_related_quotes(incoming, existing)
        upserts = (correct_prices(quotes) if correct else quotes).filter(
            col("is_offer") | ~col("price_text").eqNullSafe(col("text_before"))
        )
        with scratch_scope(), side_by_side(polls.sparkSession) as submit:
            submit(txn.append, REJECTED_FEED, feed.get_rejected_entries(entries))
            # Materialize to disk: a plan that references these rows twice would miss the cache.
            upserts = materialize(
                upserts.select(*existing.columns, "is_offer", "was_stored")
            )
            updates = upserts.filter("was_stored")
            affected_dates = collect_distinct_dates(updates, "quote_date")
            submit(
                txn.append,
                POLL_LOG,
                feed.compute_poll_stats(entries, upserts.filter("is_offer")),
            )
            txn.replace(HISTORY, updates, days=affected_dates)
            txn.append(HISTORY, upserts, bulk=True)


def _filter_pending_polls(txn: Transaction, polls: DataFrame) -> DataFrame:
    """Return polls not yet logged, comparing ids first to avoid shuffling processed payloads."""
    if not txn.segments(POLL_LOG):
        return polls
    poll_log, key = txn.read(POLL_LOG), POLL_LOG.key
    pending_ids = anti_join(polls.select(*key), poll_log, key)
    return anti_join(
        split_by_bloom_filter(polls, pending_ids, key).suspects, poll_log, key
    )


def _prefilter_related_quotes(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Bloom-filter the history on the entries' source and timestamp. False positives may remain."""
    source = resolve_alias(col("code"))
    history, entries = (df.withColumn("source", source) for df in (history, entries))
    return split_by_bloom_filter(
        history, entries, ["source", "event_time"]
    ).suspects.drop("source")


def _union_related_quotes(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return incoming quotes ranked first per key, plus stored quotes linked by corrections."""
    # Corrections group by the same expressions, so they reuse this shuffle.
    partition_cols = [col("event_time"), resolve_alias(col("code"))]
    incoming, history = (
        df.withColumn("is_offer", lit(df is incoming)) for df in (incoming, history)
    )
    # Incoming dates and prices are derived columns, so drop and recompute them after the shuffle.
    derived_cols = {
        "quote_date": utc_date(col("event_time")),
        "price": to_number(col("price_text")),
    }
    restored_cols = {
        name: when(col("is_offer"), expr).otherwise(col(name))
        for name, expr in derived_cols.items()
    }
    pruned = incoming.drop(*derived_cols)
    candidates = history.unionByName(pruned, allowMissingColumns=True).repartition(
        *partition_cols
    )
    key_window = Window.partitionBy(*partition_cols, "code", "side")
    row_num = row_number().over(
        key_window.orderBy(asc_nulls_first("poll_id"), "is_offer")
    )
    return (
        candidates.withColumns(
            {"place": row_num, "was_stored": ~bool_and("is_offer").over(key_window)}
        )
        .filter(col("place") == 1)
        .withColumn(
            "touched", bool_or("is_offer").over(Window.partitionBy(*partition_cols))
        )
        .filter("touched")
        .withColumns({"text_before": col("price_text"), **restored_cols})
    )


def load_polls(store: Store, polls: DataFrame) -> None:
    """Load pending polls without corrections, committing quotes, log and rejects atomically."""
    with store.transaction() as txn:
        merge_polls(txn, polls, correct=False)


def overwrite_corrected_history(txn: Transaction, quotes: DataFrame) -> None:
    """Correct `quotes` and overwrite the history with the result, using a single shuffle."""
    txn.overwrite(
        HISTORY, correct_prices(repartition_by_time_range(quotes)), in_time_order=True
    )


def merge_and_correct(
    txn: Transaction, polls: DataFrame, whole_history: bool = False
) -> None:
    """Merge pending polls, applying the alias and buy-price corrections.

    A store's first load also corrects its existing history. Set `whole_history` to force this for
    quotes that were ingested by other means.
    """
    if (txn.claim(FIRST_CORRECTION) or whole_history) and txn.segments(HISTORY):
        overwrite_corrected_history(txn, txn.read(HISTORY))
    merge_polls(txn, polls)


def load_and_correct(
    store: Store, polls: DataFrame, whole_history: bool = False
) -> None:
    """Load and correct polls in a single commit, so readers never see uncorrected rows."""
    with store.transaction() as txn:
        merge_and_correct(txn, polls, whole_history)


def quarantine_files(store: Store, rejects: DataFrame) -> None:
    """Quarantine file contents that are not valid polls. Rescanning does not add duplicates."""
    with store.transaction() as txn:
        txn.insert(REJECTED_FILES, rejects.distinct())
