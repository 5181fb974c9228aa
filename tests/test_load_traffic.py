"""Tests that loading polls shuffles only the changed rows, not the stored history."""

from contextlib import ExitStack
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from rateboard.jobs import ingest
from rateboard.jobs.refresh import refresh
from rateboard.jobs.setup import import_history
from rateboard.operators import keyed
from rateboard.session import SHUFFLE_CLEANUP_SETTING
from rateboard.sources import tables
from rateboard.sources.store import Store
from rateboard.streaming import polls, runner
from rateboard.streaming.live import LIVE_JOB
from tests.support.rows import at, payload, collect_sorted_rows, table
from tests.support.traffic import (
    NUM_QUOTES,
    count_large_shuffles,
    generate_large_history,
    measure_remaining_shuffle_bytes,
)


@pytest.fixture
def filled(spark, store):
    import_history(store, generate_large_history(spark), correct=True)
    return store


@pytest.fixture
def poll(spark):
    """Return a poll containing a buy that matches a stored sell, plus a new instrument."""
    entries = [("C7", 1, 2, at(seconds=7)), ("NEW", 3, 4, at(hours=20))]
    return table(spark, [(5, at(), payload(*entries))], "feed_polls")


@pytest.mark.parametrize(("pages", "most_suspects"), [(100, 10_500), (1, 40_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, pages, most_suspects
):
    monkeypatch.setattr(keyed, "SIEVE_PAGES", pages)
    df = spark.range(40_000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 40_000, 4).select(col("id").cast("int"))
    candidates_df, unmatched_df = keyed.split_by_bloom_filter(df, keys_df, ["id"])
    assert (
        set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
        and candidates_df.count() < most_suspects
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)


def test_import_corrects_and_writes_history_in_one_shuffle(spark, store):
    assert (
        count_large_shuffles(
            spark, import_history, store, generate_large_history(spark), True
        )
        == 1
    )
    assert store.read(tables.HISTORY).count() == NUM_QUOTES


def test_load_does_not_shuffle_stored_history(spark, filled, poll):
    assert count_large_shuffles(spark, ingest.load_and_correct, filled, poll) == 0
    buys_df = filled.read(tables.HISTORY).filter("side = 'buy'")
    assert collect_sorted_rows(buys_df, "code", "price") == [("C7", 7), ("NEW", 4)]


def test_live_batch_does_not_shuffle_stored_history(spark, filled, poll):
    body = '[{"code": "NEW", "type": "sell", "value": 5}]'
    request_df = table(spark, [(1, at(), body)], "markup_requests")
    batch_df = poll.unionByName(request_df, allowMissingColumns=True)
    assert (
        count_large_shuffles(
            spark, runner.commit_batch, LIVE_JOB, filled, batch_df, "live", 0
        )
        == 0
    )
    board_df = filled.read(tables.BOARDS).filter("code = 'NEW'")
    assert collect_sorted_rows(board_df, "side", "final_price") == [
        ("buy", 4),
        ("sell", 9),
    ]


def test_late_source_quote_updates_alias_text_without_shuffling_segment(spark, store):
    import_history(
        store, generate_large_history(spark).replace("C7", "USDIRRt"), correct=True
    )
    late_df = table(
        spark, [(1, at(), payload(("USDIRR", 1, "1,5", at(seconds=7))))], "feed_polls"
    )
    assert count_large_shuffles(spark, ingest.load_and_correct, store, late_df) == 0
    history_df = store.read(tables.HISTORY)
    alias_rows = collect_sorted_rows(
        history_df.filter("correction = 'alias'"), "code", "price_text", "offered_text"
    )
    assert (
        alias_rows == [("USDIRRt", "1,5", "7")] and history_df.count() == NUM_QUOTES + 2
    )


def test_refresh_does_not_shuffle_stored_history(spark, poll, tmp_path):
    store = Store(spark, str(tmp_path / "store"), "month")
    import_history(store, generate_large_history(spark, step=37), correct=True)
    requests_df = table(spark, [], "markup_requests")
    output_dir = str(tmp_path / "boards")
    assert (
        count_large_shuffles(
            spark, refresh, store, poll, requests_df, output_dir, "noon"
        )
        == 0
    )
    assert store.read(tables.HISTORY).count() == NUM_QUOTES // 10


def test_boards_stream_does_not_shuffle_stored_history(spark, filled, poll):
    assert (
        count_large_shuffles(spark, runner.replay, polls.BOARDS_JOB, filled, poll, 1)
        == 0
    )
    buys_df = filled.read(tables.BOARDS).filter("side = 'buy'")
    assert collect_sorted_rows(buys_df, "code", "final_price") == [
        ("C7", 7),
        ("NEW", 4),
    ]


def test_late_batch_overwrites_matching_keys_without_shuffling_history(
    spark, filled, poll
):
    runner.replay(polls.HISTORY_JOB, filled, poll, 1)
    late_df = table(
        spark, [(4, at(), payload(("NEW", 8, 9, at(hours=20))))], "feed_polls"
    )
    assert (
        count_large_shuffles(
            spark, runner.replay, polls.HISTORY_JOB, filled, late_df, 1
        )
        == 0
    )
    buys_df = filled.read(tables.HISTORY).filter("side = 'buy'")
    assert collect_sorted_rows(buys_df, "code", "price") == [("C7", 7), ("NEW", 9)]


def test_poll_counts_are_logged_without_shuffling_stored_history(spark, filled, poll):
    assert count_large_shuffles(spark, ingest.load_polls, filled, poll) == 0
    assert collect_sorted_rows(
        filled.read(tables.POLL_LOG), "poll_id", "inserted", "skipped"
    ) == [(5, 3, 1)]


def test_import_cleans_up_shuffle_files(spark, store):
    assert (
        measure_remaining_shuffle_bytes(
            import_history, store, generate_large_history(spark), True
        )
        == 0
    )
    assert collect_sorted_rows(store.read(tables.HISTORY), "price") == [
        (n,) for n in range(NUM_QUOTES)
    ]


def test_overlapping_transactions_restore_session_config(spark, store):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as stack, store.transaction():
        stack.enter_context(store.transaction())
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_refresh_does_not_shuffle_partially_purged_month(spark, poll, tmp_path):
    store = Store(spark, str(tmp_path / "store"), "month")
    import_history(store, generate_large_history(spark), correct=True)
    requests_df = table(spark, [], "markup_requests")
    output_dir = str(tmp_path / "boards")
    half = Fraction(1, 2)
    assert (
        count_large_shuffles(
            spark, refresh, store, poll, requests_df, output_dir, "noon", half
        )
        == 0
    )
    retained_df = store.read(tables.HISTORY).filter("code != 'NEW'")
    assert collect_sorted_rows(retained_df, "price") == [
        (n,) for n in range(NUM_QUOTES // 2 + 1, NUM_QUOTES)
    ]


def test_batch_writes_new_quotes_without_extra_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), "month")
    entries = [(f"C{n % 50}", 0, n, at(seconds=n)) for n in range(NUM_QUOTES // 2)]
    rows = [(n, at(), payload(*entries[n::100])) for n in range(100)]
    polls_df = table(spark, rows, "feed_polls")
    # One shuffle each for the polls, their entries and the resulting quotes.
    assert (
        count_large_shuffles(
            spark, runner.replay, polls.HISTORY_JOB, store, polls_df, 1
        )
        == 3
    )
    buys_df = store.read(tables.HISTORY).filter("side = 'buy'")
    assert collect_sorted_rows(buys_df, "price") == [
        (n,) for n in range(NUM_QUOTES // 2)
    ]


def test_resumed_load_does_not_shuffle_processed_polls(spark, store, poll):
    # Synthetic payloads that cannot be parsed and compress poorly.
    malformed_rows = [
        (n, at(), Random(n).randbytes(5_000).hex()) for n in range(10, 110)
    ]
    processed_df = table(spark, malformed_rows, "feed_polls")
    ingest.load_polls(store, processed_df)
    assert (
        count_large_shuffles(
            spark, ingest.load_polls, store, processed_df.union(poll).union(poll)
        )
        == 0
    )
    log_rows = collect_sorted_rows(store.read(tables.POLL_LOG), "poll_id", "inserted")
    assert log_rows == [(5, 4), *((n, 0) for n in range(10, 110))]
