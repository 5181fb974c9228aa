"""Tests that inserts, updates, deletes and compactions do not shuffle stored tables."""

import pytest
from rateboard.jobs.setup import import_history
from rateboard.jobs.upkeep import compact
from rateboard.sources.store import Store
from rateboard.sources.tables import HISTORY
from tests.support.rows import create_arrivals_df, at, collect_sorted_rows
from tests.support.traffic import generate_large_history


@pytest.fixture
def monthly(spark, tmp_path):
    return Store(spark, str(tmp_path), "month")


@pytest.fixture
def offered(spark):
    """Return two arrivals: an existing key with a different price, and a new key."""
    rows = [
        (1, at(), "C7", "sell", at(seconds=7), -1),
        (2, at(), "NEW", "sell", at(), -2),
    ]
    return create_arrivals_df(spark, rows)


def test_compaction_preserves_large_file_in_segment_with_small_files(spark, monthly):
    quotes_df = generate_large_history(spark).filter("int(price) < 30005")
    import_history(
        monthly,
        quotes_df.union(generate_large_history(spark).filter("int(price) >= 59990")),
    )
    original_rows = collect_sorted_rows(monthly.read(HISTORY), "code", "price")
    compact(monthly, HISTORY, file_rows=1000)
    compacted_df = monthly.read(HISTORY)
    assert (
        len(compacted_df.inputFiles()) == 2
        and collect_sorted_rows(compacted_df, "code", "price") == original_rows
    )
