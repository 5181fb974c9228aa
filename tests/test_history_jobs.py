from datetime import date

import pytest
from rateboard.jobs.setup import import_history
from rateboard.operators.quotes import KEY
from rateboard.sources.tables import HISTORY, REJECTED_HISTORY
from tests.support.rows import at, collect_sorted_rows, table


def make_hourly_quotes(count):
    return [("A", "sell", at(hours=-n), n) for n in range(count)]


def prices(store):
    return [
        price for *_, price in collect_sorted_rows(store.read(HISTORY), *KEY, "price")
    ]


def test_import_history_is_idempotent(spark, store):
    rows = [
        ("A", "buy", "01-02-2024 00:00:00", "NaN"),
        ("A", "buy", "30-02-2024 00:00:00", " 1"),
    ]
    for _ in range(2):
        import_history(store, table(spark, rows, "quote_history"))
    assert collect_sorted_rows(store.read(HISTORY), *KEY, "price") == [
        ("A", "buy", at(), None)
    ]
    assert collect_sorted_rows(store.read(REJECTED_HISTORY)) == rows[1:]
