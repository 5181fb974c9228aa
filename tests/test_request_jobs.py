"""Tests for store initialization and the jobs that apply markup and promotion requests."""

import json

import pytest
from rateboard.jobs.setup import import_markups, import_promotions, initialize_store
from rateboard.sources import tables
from tests.support.rows import at, collect_sorted_rows, table


def markup_requests(spark, items_by_id):
    def serialize_body(items):
        return json.dumps(
            [
                {"code": code, "type": side, "value": markup}
                for code, side, markup in items
            ]
        )

    return table(
        spark,
        [(n, at(), serialize_body(items)) for n, items in items_by_id.items()],
        "markup_requests",
    )


def write_promotion_flags(store, flags):
    rows = [(f"key {n}", "text", flag) for n, flag in enumerate(flags)]
    import_promotions(store, table(store.spark, rows, "promotions"))


def read_promotion_flags(store):
    return [
        flag
        for _, flag in collect_sorted_rows(
            store.read(tables.PROMOTIONS), "last_update", "enabled"
        )
    ]


def test_initialize_store_adds_only_missing_tables_and_markups(spark, store):
    import_markups(store, table(spark, [("USDIRR", "buy", None)], "markups"))
    for _ in range(2):
        initialize_store(store)
    snapshot = store.snapshot()
    assert all(
        map(snapshot.exists, (tables.HISTORY, tables.MARKUPS, tables.PROMOTIONS))
    )
    markups = {
        row[:2]: row[2] for row in collect_sorted_rows(snapshot.read(tables.MARKUPS))
    }
    assert len(markups) == 16
    assert (markups["USDIRR", "buy"], markups["USDIRR", "sell"]) == (None, 200)
    assert (markups["EURIRR", "buy"], markups["EURIRR", "sell"]) == (200, 150)
