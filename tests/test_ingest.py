import pytest

from rateboard.jobs.ingest import load_and_correct, load_polls, quarantine_files
from rateboard.jobs.refresh import refresh
from rateboard.jobs.setup import import_history
from rateboard.operators import feed
from rateboard.operators.corrections import (
    copy_alias_prices,
    correct_prices,
    mirror_sells,
)
from rateboard.operators.quotes import KEY, parse_quotes
from rateboard.sources.landing import land_polls, scan_documents, scan_landed_polls
from rateboard.sources.store import PERIODS, Store
from rateboard.sources.tables import (
    HISTORY,
    POLL_LOG,
    REJECTED_FEED,
    REJECTED_FILES,
    REJECTED_MARKUP_REQUESTS,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.faults import stopped_at_commit
from tests.support.rows import (
    at,
    create_history_df,
    payload,
    collect_sorted_rows,
    table,
)

SNAPSHOT = payload(
    ("USDIRR", "60000", "60300", at()),
    ("USDIRRt", 1, 2, at()),
    ("18AYAR", "2500.5", None, at()),
    (None, "5", "6", at()),
    ("EURIRR", "5", "6", "soon"),
)


def polls(spark, *payloads, first_id=1):
    rows = [(poll_id, at(), text) for poll_id, text in enumerate(payloads, first_id)]
    return table(spark, rows, "feed_polls")


def prices(store):
    return collect_sorted_rows(store.read(HISTORY), "code", "side", "price")


def test_load_inserts_corrects_and_quarantines(spark, store):
    load_and_correct(store, polls(spark, SNAPSHOT, "<html>"))
    assert prices(store) == [
        ("18AYAR", "buy", None),
        ("18AYAR", "sell", None),
        ("USDIRR", "buy", 60300),
        ("USDIRR", "sell", 60300),
        ("USDIRRt", "buy", 60300),
        ("USDIRRt", "sell", 60300),
    ]
    rejects = collect_sorted_rows(store.read(REJECTED_FEED).drop("reason"))
    assert rejects == [(1, 5, "EURIRR", "soon"), (2, 0, None, "<html>")]
    assert collect_sorted_rows(store.read(POLL_LOG)) == [
        (1, True, 5, 1, 1, 6, 0),
        (2, False, 0, 0, 0, 0, 0),
    ]


def test_load_is_atomic_and_idempotent(spark, store):
    """Check that an interrupted load changes nothing and retries apply corrections only once.

    A second correction would give an alias buy with no matching sell the source's sell price.
    """
    initial_prices = [
        ("USDIRR", "buy", 10),
        ("USDIRR", "sell", 11),
        ("USDIRRt", "buy", 1),
    ]
    import_history(
        store,
        create_history_df(spark, [(*row[:2], at(), row[2]) for row in initial_prices]),
    )
    pending_df = polls(spark, payload(("USDIRR", 98, 99, at())))
    with stopped_at_commit():
        load_and_correct(store, pending_df)
    assert prices(store) == initial_prices
    load_and_correct(store, pending_df)
    load_and_correct(store, pending_df)
    assert prices(store) == [
        ("USDIRR", "buy", 11),
        ("USDIRR", "sell", 11),
        ("USDIRRt", "buy", 10),
    ]


def test_incremental_load_corrects_stored_rows_without_rewriting_other_days(
    spark, store
):
    load_and_correct(
        store, polls(spark, payload(("USDIRRt", 1, 2, at()), ("A", 3, 4, at(days=1))))
    )
    other_day_segments = store.snapshot().segments(HISTORY, [at(days=1).date()])
    load_and_correct(store, polls(spark, payload(("USDIRR", 8, 9, at())), first_id=2))
    assert [price for *_, price in prices(store)] == [4, 4, 9, 9, 9, 9]
    assert store.snapshot().segments(HISTORY, [at(days=1).date()]) == other_day_segments


def test_load_resumes_after_last_processed_poll(spark, store):
    first_payload = payload(("A", 1, 2, at()))
    second_payload = payload(("A", 3, 4, at()), ("B", 5, 6, at()))
    load_polls(store, polls(spark, first_payload))
    load_polls(store, polls(spark, first_payload, second_payload))
    assert [price for *_, price in prices(store)] == [1, 2, 5, 6]
    assert collect_sorted_rows(
        store.read(POLL_LOG), "poll_id", "inserted", "skipped"
    ) == [(1, 2, 0), (2, 2, 2)]


def test_late_poll_is_logged_and_overwrites_matching_keys(spark, store):
    load_and_correct(store, polls(spark, payload(("A", 1, 5, at())), first_id=5))
    late_payload = payload(("A", 1, 4, at()), ("B", 1, 2, at()))
    load_and_correct(store, polls(spark, "[", late_payload, first_id=3))
    assert [price for *_, price in prices(store)] == [4, 4, 2, 2]
    assert collect_sorted_rows(store.read(POLL_LOG), "poll_id", "inserted") == [
        (3, 0),
        (4, 4),
        (5, 2),
    ]
    assert collect_sorted_rows(store.read(REJECTED_FEED), "poll_id") == [(3,)]


@pytest.mark.parametrize("period", PERIODS)
def test_incremental_loads_match_single_load_for_any_partition_period(
    spark, tmp_path, period
):
    store = Store(spark, str(tmp_path), period)
    initial_prices = [
        ("USDIRR", "buy", 10),
        ("USDIRR", "sell", 11),
        ("USDIRRt", "buy", 1),
    ]
    import_history(
        store,
        create_history_df(spark, [(*row[:2], at(), row[2]) for row in initial_prices]),
    )
    for poll_id, event_time in enumerate([at(days=1), at(days=2), at(hours=1)]):
        poll_df = polls(spark, payload(("A", 1, 2, event_time)), first_id=poll_id)
        load_and_correct(store, poll_df, whole_history=poll_id == 2)
    assert [price for *_, price in prices(store)[6:]] == [11, 11, 10]


def test_quotes_stored_without_price_text_keep_their_price(spark, store):
    quotes_df = parse_quotes(
        create_history_df(spark, [("A", "buy", at(), 1), ("A", "sell", at(), 2)])
    )
    store.save(HISTORY, quotes_df.drop("price_text"))
    load_and_correct(store, polls(spark))
    assert prices(store) == [("A", "buy", 2), ("A", "sell", 2)]


def test_load_rewrites_only_segments_with_changed_rows(spark, store):
    def load_and_get_segments(poll_id, *entries):
        load_and_correct(store, polls(spark, payload(*entries), first_id=poll_id))
        return set(store.snapshot().segments(HISTORY))

    unrelated_segments = load_and_get_segments(1, ("A", 1, 2, at()))
    segments_before = load_and_get_segments(2, ("USDIRRt", 1, 2, at()))
    assert (
        load_and_get_segments(3, ("A", 8, 9, at()), ("USDIRRt", 8, 9, at()))
        == segments_before
    )
    segments_after = load_and_get_segments(4, ("USDIRR", 5, 6, at()))
    assert (
        segments_after & segments_before == unrelated_segments
        and len(segments_after) == 2
    )


def test_malformed_landing_records_are_quarantined_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    land_polls(polls(spark, "whole"), str(landing_dir))
    # Two synthetic malformed records: one has no poll ID and one is truncated.
    malformed_lines = ['{"payload": "no id"}', '{"poll_id": 2, "payload": "cut o']
    (landing_dir / "more.json").write_text("\n".join(malformed_lines))
    landed = scan_landed_polls(spark, str(landing_dir))
    for _ in range(2):
        quarantine_files(store, landed.rejects)
    assert collect_sorted_rows(landed.polls) == [(1, at(), "whole")]
    assert [
        text for (text,) in collect_sorted_rows(store.read(REJECTED_FILES), "raw_text")
    ] == malformed_lines


def test_combined_corrections_match_sequential_corrections(spark):
    quotes_df = parse_quotes(
        table(
            spark, generate_edge_case_tables(seed=3)["quote_history"], "quote_history"
        )
    )
    aliases = {"USDIRRt": "USDIRR", "": "USDIRR", "EURIRR": "TRYIRR"}
    sequential_df = mirror_sells(copy_alias_prices(quotes_df, aliases))
    combined_df = correct_prices(quotes_df, aliases)
    assert collect_sorted_rows(combined_df, *KEY, "price") == collect_sorted_rows(
        sequential_df, *KEY, "price"
    )


def test_saved_responses_are_read_as_polls(spark, tmp_path):
    (tmp_path / "poll-17.json").write_text(
        payload(("A", 1, 2, "now")).replace(", ", ",\n")
    )
    (tmp_path / "18.json").write_text("{")
    (tmp_path / "notes.json").write_text(SNAPSHOT)
    landed = scan_documents(spark, str(tmp_path))
    assert collect_sorted_rows(landed.rejects, "raw_text") == [(SNAPSHOT,)]
    entries_df = feed.parse_feed_entries(landed.polls)
    assert collect_sorted_rows(feed.filter_entries_with_code(entries_df)) == [
        (17, 1, "A", 1, 2, "now")
    ]


def test_restarted_refresh_publishes_same_boards(spark, store, tmp_path):
    pending_df = polls(
        spark, payload(*(("AIRR", 0, 100 + n, at(hours=n)) for n in range(20)))
    )
    bodies = ['[{"code": "AIRR", "type": "sell", "value": 5}]', "[5]"]
    requests_df = table(
        spark, [(n, at(), body) for n, body in enumerate(bodies)], "markup_requests"
    )
    output_dir = str(tmp_path / "boards")
    with stopped_at_commit(committed=True):
        refresh(store, pending_df, requests_df, output_dir, run_id="noon")
    boards_df = refresh(store, pending_df, requests_df, output_dir, run_id="noon")
    assert collect_sorted_rows(boards_df, "side", "final_price") == [
        ("buy", 119),
        ("sell", 124),
    ]
    assert store.read(HISTORY).count() == 4
    assert collect_sorted_rows(store.read(REJECTED_MARKUP_REQUESTS), "body") == [
        ("[5]",)
    ]
