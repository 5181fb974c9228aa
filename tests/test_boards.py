"""Tests for the boards against hand-computed results, and for the JSON published to clients."""

import json
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from rateboard.jobs import publish
from rateboard.jobs.setup import build_default_markups
from rateboard.operators import boards, display
from rateboard.operators.markups import group_markups_by_code, parse_markups
from rateboard.sources.exports import get_current_version_path
from tests.support.rows import (
    at,
    create_history_df,
    create_quotes_df,
    collect_sorted_rows,
    table,
)

# code, side, previous price, latest price
PRICE_CHANGES = [
    ("USDIRR", "sell", 60000, 63000),
    ("USDIRR", "buy", 59900, 59600),
    ("TRYIRR", "sell", 1900, 1904),
    ("TRYIRR", "buy", 1900, 1908),
    ("EURUSD", "sell", 1, 1.08),
    ("18AYAR", "sell", 0, 2500),
]


@pytest.fixture(scope="module")
def quotes(spark):
    """Create quotes for 31 January and 1 February, whose dates sort in reverse as strings."""
    previous = [
        (code, side, at(minutes=-2), price) for code, side, price, _ in PRICE_CHANGES
    ]
    latest = [(code, side, at(), price) for code, side, _, price in PRICE_CHANGES]
    return create_quotes_df(
        spark, [*previous, *latest, ("USDIRRt", "sell", at(), 63000)]
    )


def read_published_section(spark, export_dir, section=""):
    files = Path(get_current_version_path(spark, str(export_dir)), section).glob(
        "part-*"
    )
    lines = (line for file in files for line in file.read_bytes().splitlines())
    return sorted(map(json.loads, lines), key=str)


def test_flat_boards(spark, quotes):
    boards_df = boards.build_boards(quotes, build_default_markups(spark))
    assert collect_sorted_rows(
        boards_df, "code", "side", "board", "final_price", "change_ratio"
    ) == [
        ("18AYAR", "sell", "parity", 2500, None),
        ("EURUSD", "sell", "parity", D("1.08"), D("0.08")),
        ("TRYIRR", "buy", "price", 2108, 0),
        ("TRYIRR", "sell", "price", 2054, 0),
        ("USDIRR", "buy", "price", 59800, D("-0.01")),
        ("USDIRR", "sell", "price", 63200, D("0.05")),
        ("USDIRRt", "sell", "price", 63150, 0),
    ]


def test_display_board(spark, quotes):
    board_df = display.display_board(quotes, build_default_markups(spark)).drop(
        "event_time", "prev_time"
    )
    assert collect_sorted_rows(board_df) == [
        ("18AYAR", "buy", None, "negative", 0),
        ("18AYAR", "sell", 2500, "negative", 0),
        ("EURUSD", "buy", None, "negative", 0),
        ("EURUSD", "sell", 0, "negative", 8),
        ("TRYIRR", "buy", 2110, "negative", D("10.95")),
        ("TRYIRR", "sell", 2055, "negative", D("8.11")),
        ("USDIRR", "buy", 59800, "positive", D("0.17")),
        ("USDIRR", "sell", 63200, "positive", D("5.33")),
        ("USDIRRt", "buy", None, "no change", 0),
        ("USDIRRt", "sell", 63150, "no change", 0),
    ]


def test_misaligned_sides_fan_out_and_nest_into_one_row(spark):
    sides = ["buy", "sell", "buy", "sell"]
    rows = [("XIRR", side, at(hours=n), 100 * n) for n, side in enumerate(sides, 1)]
    board_df = display.display_board(
        create_quotes_df(spark, rows), build_default_markups(spark)
    )
    assert board_df.count() == 8
    prices = (("buy", 300), ("sell", 400))
    assert collect_sorted_rows(display.nest_display_board(board_df)) == [
        ("XIRR", "assets", "x", "01-02-2024 04:00:00", "negative", 0, prices)
    ]


def test_published_flat_board_preserves_null_fields(spark, quotes, tmp_path):
    publish.publish_board(
        boards.build_parity_board(quotes, build_default_markups(spark)), str(tmp_path)
    )
    assert read_published_section(spark, tmp_path)[0] == {
        "code": "18AYAR",
        "type": "sell",
        "price": 2500,
        "lastUpdate": "01-02-2024 00:00:00",
        "change_ratio": None,
    }


def test_nested_board_always_has_three_sections(spark, tmp_path):
    board_df = display.build_manual_board(build_default_markups(spark), at())
    publish.publish_nested_board(board_df, str(tmp_path))
    assert len(read_published_section(spark, tmp_path, "section=assets")) == 7
    assert Path(get_current_version_path(spark, str(tmp_path)), "section=gold").is_dir()
    (alias,) = read_published_section(spark, tmp_path, "section=parity")
    assert alias["code"] == "USDIRRt" and alias["lastUpdate"] == "01-02-2024 00:00:00"
    assert alias["prices"] == {
        "buy": {"type": "buy", "price": 200},
        "sell": {"type": "sell", "price": 150},
    }


def test_markup_matrix_has_one_field_per_side(spark, tmp_path):
    rows = [('A"', "buy", "1.5"), ('A"', "Buy", "NaN"), ('A"', "code", "3")]
    matrix_df = group_markups_by_code(parse_markups(table(spark, rows, "markups")))
    publish.publish_markup_matrix(matrix_df, str(tmp_path))
    assert read_published_section(spark, tmp_path) == [
        {"code": 'A"', "buy": 1.5, "Buy": None, "code_": 3}
    ]


def test_publish_from_uninitialized_store_fails_without_output(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish.publish_view(store, "price", str(tmp_path / "board"), at())
    assert not (tmp_path / "board").exists()


def test_only_successful_export_replaces_previous_version(spark, tmp_path):
    first_df = create_history_df(spark, [("A", "buy", at(), 1), ("B", "buy", at(), 2)])
    second_df = create_history_df(spark, [("C", "sell", at(), None)])
    for df in (first_df, second_df):
        publish.publish_raw_quotes(df, str(tmp_path))
    failing_df = first_df.repartition(2).withColumn(
        "price", raise_error("code").cast("string")
    )
    with pytest.raises(PySparkException):
        publish.publish_raw_quotes(failing_df, str(tmp_path))
    assert read_published_section(spark, tmp_path) == [
        {
            "code": "C",
            "type": "sell",
            "price": None,
            "lastUpdate": "01-02-2024 00:00:00",
        }
    ]


def test_version_numbering_continues_after_old_versions_are_deleted(spark, tmp_path):
    (tmp_path / "edition-000003").mkdir()
    (tmp_path / "edition-000003" / "_PUBLISHED").touch()
    assert get_current_version_path(spark, str(tmp_path)).endswith("000003")
    publish.publish_raw_quotes(
        create_history_df(spark, [("A", "buy", at(), 1)]), str(tmp_path)
    )
    assert get_current_version_path(spark, str(tmp_path)).endswith("000004")
