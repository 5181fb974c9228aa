"""End-to-end tests of the store lifecycle through the CLI."""

from pathlib import Path

import pytest

from rateboard.cli import COMMANDS, main
from rateboard.jobs.publish import VIEWS
from rateboard.sources.exports import read_export
from rateboard.sources.tables import HISTORY, PROMOTIONS
from tests.support.awkward import write_tables
from tests.support.rows import at, format_feed_time, payload, collect_sorted_rows, table

TABLES = {
    "quote_history": [
        ("UNTIMED", "sell", "soon", "1"),
        ("USDIRR", "sell", format_feed_time(at(hours=-1)), "1,5"),
        *(
            ("USDIRR", "sell", format_feed_time(at(hours=-n)), "100")
            for n in range(2, 20)
        ),
    ],
    "promotions": [("2024-01-01 00:00:00+00", "welcome", True)],
    "feed_polls": [(1, at(), payload(("USDIRR", 1, 110, at())))],
    "quote_arrivals": [
        (1, at(), "EURUSD", "sell", format_feed_time(at(days=-1)), "1.1")
    ],
    "markup_requests": [(1, at(), '[{"code": "USDIRR", "type": "buy", "value": -10}]')],
    "promo_requests": [(1, at(), "post", '{"textvalue": "sale"}')],
}


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(tmp_path, TABLES)


def test_pipeline_from_setup_to_published_boards(spark, store, data, tmp_path):
    def run_cli(*args):
        main([*args, "--store", store.root.address])

    run_cli("setup")
    for job in (
        "import",
        "load-polls",
        "append-quotes",
        "apply-markups",
        "post-promotions",
    ):
        run_cli(job, "--data", data)
    run_cli("toggle-promotions", "--run-id", "1")
    run_cli("clean", "--run-id", "1", "--share", "1/2")
    for job in ("repair", "compact", "list-expired"):
        run_cli(job)
    for view in VIEWS:
        run_cli(
            "publish", view, "--out", str(tmp_path / view), "--now", "2024-03-01T12:00"
        )
        assert list(Path(tmp_path, view).rglob("_PUBLISHED"))

    assert store.read(HISTORY).count() == 11
    assert collect_sorted_rows(store.read(PROMOTIONS), "enabled") == [
        (False,),
        (False,),
    ]
    board_df = read_export(spark, str(tmp_path / "price"), "type string, price double")
    assert collect_sorted_rows(board_df) == [("buy", 100), ("sell", 310)]
    codes_df = read_export(spark, str(tmp_path / "instruments"), "code string")
    assert collect_sorted_rows(codes_df) == [("UNTIMED",), ("USDIRR",)]
    recent_df = read_export(spark, str(tmp_path / "recent"), "price string")
    assert [price for (price,) in collect_sorted_rows(recent_df)] == [
        "1,5",
        *["100"] * 8,
        "110",
        "110",
    ]


def test_stream_runs_until_drained(spark, store, tmp_path):
    inbox = str(tmp_path / "inbox")
    table(spark, TABLES["feed_polls"], "feed_polls").write.parquet(inbox)
    main(
        [
            "stream",
            "history",
            "--store",
            store.root.address,
            "--inbox",
            inbox,
            "--drain",
        ]
    )
    assert collect_sorted_rows(store.read(HISTORY), "side", "price") == [
        ("buy", 110),
        ("sell", 110),
    ]


def test_query_result_is_saved_as_parquet(spark, data, tmp_path):
    main(
        ["query", "instrument_list", "--data", data, "--save", str(tmp_path / "codes")]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "codes"))) == [
        ("UNTIMED",),
        ("USDIRR",),
    ]


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert name in capsys.readouterr().out
