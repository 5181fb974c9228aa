"""Tests for streaming jobs with out-of-order data, duplicates and restarts.

In-order delivery is covered by `test_queries`.
"""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from rateboard.cli import main
from rateboard.jobs.setup import import_history, import_markups
from rateboard.plans.sql import get_equivalent_sql
from rateboard.sources.exports import read_export
from rateboard.sources.inputs import Inputs
from rateboard.sources.tables import BOARDS, HISTORY, MARKUPS, PROMOTIONS, REJECTED_FEED
from rateboard.streaming import (
    alerts,
    candles,
    pairs,
    polls,
    requests,
    runner,
    sessions,
)
from rateboard.streaming.catalog import STREAM_JOBS
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.faults import stopped_at_commit
from tests.support.rows import (
    create_arrivals_df,
    assert_rows_equal,
    at,
    format_feed_time,
    create_duckdb_views,
    payload,
    collect_sorted_rows,
    table,
)

# Sample rows for each input log. The last row arrives after the stream stops, the rest before.
LOG_ROWS = {
    "feed_polls": [(n, at(), payload(("A", 1, 2 + n, at(hours=n)))) for n in range(2)],
    "markup_requests": [
        (n, at(), f'[{{"code": "C{n}", "type": "buy", "value": {n}}}]')
        for n in range(2)
    ],
    "promo_requests": [
        (0, at(), "post", '{"textvalue": ""}'),
        (1, at(), "toggle", None),
    ],
    "quote_arrivals": [
        (0, at(), "A", "sell", format_feed_time(at()), "2"),
        (1, at(), "A", "sell", format_feed_time(at(seconds=1)), "3"),
        (2, at(), "A", "buy", format_feed_time(at()), "1"),
        (3, at(), "A", "buy", format_feed_time(at(seconds=1)), "5"),
    ],
}
# Expected output of each job after a restart, as (table, column, values).
EXPECTED_AFTER_STOP = {
    "feed-quotes": (polls.FEED_QUOTES, "price", [1, 1, 2, 3]),
    "history": (HISTORY, "price", [2, 2, 3, 3]),
    "boards": (BOARDS, "change_ratio", [0.5, 0.5]),
    "markups": (MARKUPS, "markup", [0, 1]),
    "promotions": (PROMOTIONS, "enabled", [False]),
    "candles": (candles.HOURLY_CANDLES, "quote_count", [2, 2]),
    "side-pairs": (pairs.SIDE_PAIRS, "spread", [-2, 1]),
    "alerts": (alerts.PRICE_ALERTS, "arrival_id", [1, 3]),
    "sessions": (sessions.SESSIONS, "arrivals", [4]),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("logs"), generate_edge_case_tables(seed=2)
        ),
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (polls.FEED_QUOTES_JOB, {polls.FEED_QUOTES: "stream_feed_quotes"}),
        (polls.HISTORY_JOB, {HISTORY: "stream_history", REJECTED_FEED: "feed_rejects"}),
        (polls.BOARDS_JOB, {BOARDS: "stream_board"}),
        (requests.MARKUPS_JOB, {MARKUPS: "stream_markups"}),
        (candles.CANDLES_JOB, {candles.HOURLY_CANDLES: "stream_candles"}),
        (pairs.PAIRS_JOB, {pairs.SIDE_PAIRS: "stream_side_pairs"}),
        (sessions.SESSIONS_JOB, {sessions.SESSIONS: "stream_quote_sessions"}),
    ],
    ids=lambda value: getattr(value, "name", "tables"),
)
def test_overlapping_out_of_order_batches_match_reference_sql(
    inputs, store, job, expected
):
    import_markups(store, inputs.table("markups"))
    log_df = inputs.table(job.log)
    bucket = pmod(xxhash64(log_df.columns[0]), lit(5))
    for batch_id, bucket_ids in enumerate([(0, 1, 2), (2, 3, 4)]):
        runner.commit_batch(
            job, store, log_df.filter(bucket.isin(*bucket_ids)), "test", batch_id
        )
    with create_duckdb_views(inputs.folder) as conn:
        for output_table, query_name in expected.items():
            reference = conn.sql(get_equivalent_sql(query_name))
            is_sessions_table = output_table is sessions.SESSIONS
            actual_df = (
                sessions.read_sessions(store.snapshot())
                if is_sessions_table
                else store.read(output_table)
            )
            assert_rows_equal(
                collect_sorted_rows(actual_df, *reference.columns),
                collect_sorted_rows(reference),
            )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarted_stream_processes_records_exactly_once(spark, store, tmp_path, name):
    job = STREAM_JOBS[name]
    inbox = str(tmp_path / "inbox")
    *initial_rows, last_row = LOG_ROWS[job.log]
    table(spark, initial_rows, job.log).write.parquet(inbox)
    for committed in (False, True):
        with stopped_at_commit(committed=committed):
            runner.drain(job, store, inbox)
    table(spark, [last_row], job.log).write.parquet(inbox, mode="append")
    runner.drain(job, store, inbox)
    output_table, column, expected_values = EXPECTED_AFTER_STOP[name]
    assert [
        value for (value,) in collect_sorted_rows(store.read(output_table), column)
    ] == expected_values


def test_live_boards_are_published_after_failure_between_commit_and_export(
    spark, store, tmp_path
):
    for log_name in ("feed_polls", "markup_requests"):
        table(spark, LOG_ROWS[log_name], log_name).write.parquet(
            str(tmp_path / log_name)
        )
    dirs_by_option = {
        "--inbox": "feed_polls",
        "--requests": "markup_requests",
        "--out": "boards",
    }
    command = ["live", "--drain", "--store", store.root.address]
    command += [
        f"{option}={tmp_path / name}" for option, name in dirs_by_option.items()
    ]
    with stopped_at_commit(committed=True):
        main(command)
    main(command)
    published_df = read_export(
        spark, str(tmp_path / "boards"), "type string, price double"
    )
    assert collect_sorted_rows(published_df) == [
        ("buy", 3, "parity"),
        ("sell", 3, "parity"),
    ]


def test_batch_does_not_read_session_files_from_other_days(spark, store):
    def commit_arrivals(batch_id, *event_times):
        rows = [
            (10 * batch_id + n, at(), "A", "buy", event_time, 1)
            for n, event_time in enumerate(event_times)
        ]
        runner.commit_batch(
            sessions.SESSIONS_JOB, store, create_arrivals_df(spark, rows), "t", batch_id
        )

    commit_arrivals(0, at(seconds=-1), at(seconds=1))
    # Deliberately corrupt the files of the session spanning midnight so that any read fails.
    for path in Path(store.table_path(sessions.SESSIONS.name)).rglob("*.parquet"):
        path.write_bytes(b"ruined")
    commit_arrivals(1, at(days=1))
    assert store.snapshot().read(sessions.SESSIONS, [at(days=1).date()]).count() == 1


def test_batch_is_retried_after_write_conflict(spark, store):
    conflicting_writes = [table(spark, [("A", "buy", "1")], "markups")]

    def apply_batch(txn, df):
        txn.insert(MARKUPS, df)
        if conflicting_writes:
            import_markups(store, conflicting_writes.pop())

    batch_df = table(spark, [("A", "buy", "2"), ("B", "buy", "3")], "markups")
    runner.commit_batch(
        runner.StreamJob("insert", "markups", apply_batch), store, batch_df, "test", 0
    )
    assert collect_sorted_rows(store.read(MARKUPS), "code", "markup") == [
        ("A", 1),
        ("B", 3),
    ]


def test_board_reflects_late_source_quote_and_new_markups(spark, store):
    def commit_poll_and_get_prices(poll_id, *entries):
        batch_df = table(spark, [(poll_id, at(), payload(*entries))], "feed_polls")
        runner.commit_batch(polls.BOARDS_JOB, store, batch_df, "test", poll_id)
        return collect_sorted_rows(
            store.read(BOARDS).filter("code = 'USDIRRt'"), "side", "final_price"
        )

    newer_entries = [("USDIRR", 1, 70, at(hours=hours)) for hours in (1, 2)]
    assert commit_poll_and_get_prices(1, ("USDIRRt", 1, 2, at()), *newer_entries) == [
        ("buy", 2),
        ("sell", 2),
    ]
    import_markups(store, table(spark, [("USDIRRt", "sell", "5")], "markups"))
    assert commit_poll_and_get_prices(2, ("USDIRR", 1, 60, at())) == [
        ("buy", 60),
        ("sell", 65),
    ]


def test_late_and_duplicate_quotes_do_not_trigger_alerts(spark, store):
    minutes_and_prices = [
        [(5, 100), (4, 500)],
        [(5, 500), (7, 102), (6, 500), (8, 103), (9, 100)],
    ]
    for batch_id, quotes in enumerate(minutes_and_prices):
        rows = [
            (10 * batch_id + n, at(), "A", "sell", at(minutes=minute), price)
            for n, (minute, price) in enumerate(quotes)
        ]
        runner.commit_batch(
            alerts.ALERTS_JOB, store, create_arrivals_df(spark, rows), "test", batch_id
        )
    alert_rows = collect_sorted_rows(
        store.read(alerts.PRICE_ALERTS), "arrival_id", "prev_price", "price"
    )
    assert alert_rows == [(11, 100, 102), (14, 103, 100)]
