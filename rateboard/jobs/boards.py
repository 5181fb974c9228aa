"""Materialize both flat boards in the store so that publishing avoids a full history scan.

Each commit that writes the boards records the history and markup versions they were built from.
This detects stale boards when another job, such as retention cleanup, changes a source table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rateboard.functions.pricing import add_markup
from rateboard.operators.boards import (
    BOARD_COLUMNS,
    build_board_states,
    build_boards,
    board_states_to_quotes,
)
from rateboard.operators.keyed import anti_join
from rateboard.operators.markups import with_markup
from rateboard.operators.quotes import KEY, SERIES, latest_n_per_group
from rateboard.sources.store import Snapshot, Store, Table, Transaction, period_of
from rateboard.sources.tables import BOARDS, HISTORY, MARKUPS


def _is_synced_with(snapshot: Snapshot, table: Table) -> bool:
    return snapshot.runs.get(f"boards:{table.name}") == snapshot.version(table)


def boards_are_current(snapshot: Snapshot) -> bool:
    return _is_synced_with(snapshot, HISTORY) and _is_synced_with(snapshot, MARKUPS)


def _record_source_versions(txn: Transaction) -> None:
    for table in (HISTORY, MARKUPS):
        txn.note(f"boards:{table.name}", txn.version(table))


def rebuild_boards(txn: Transaction) -> None:
    """Rebuild the boards from the full history. Required initially and after deletes."""
    txn.overwrite(BOARDS, build_board_states(txn.read(HISTORY), txn.read(MARKUPS)))
    _record_source_versions(txn)


def update_boards(txn: Transaction) -> None:
    """Update the boards to reflect a transaction, which must not have deleted any quotes.

    If the boards were in sync with the history before the transaction, only its new segments are
    read, and only buckets with new quotes or changed prices are rewritten.
    """
    if not _is_synced_with(txn.base, HISTORY):
        rebuild_boards(txn)
        return
    if boards_are_current(txn):
        return
    markups = txn.read(MARKUPS)
    new_segments = set(txn.segments(HISTORY)).difference(txn.base.segments(HISTORY))
    quotes = txn.read_segments(HISTORY, new_segments).select(*KEY, "price")
    affected_codes = quotes.select("code")
    if not _is_synced_with(txn, MARKUPS):
        affected_codes = affected_codes.union(
            _find_stale_prices(txn.read(BOARDS), markups).select("code")
        )
    buckets = {
        bucket
        for (bucket,) in affected_codes.select(BOARDS.bucket()).distinct().collect()
    }
    if buckets:
        segments = [name for name in txn.segments(BOARDS) if period_of(name) in buckets]
        latest = latest_n_per_group(quotes, SERIES, 2).drop("recency")
        retained = anti_join(
            board_states_to_quotes(txn.read_segments(BOARDS, segments)), latest, KEY
        )
        txn.swap(
            BOARDS, segments, build_board_states(retained.unionByName(latest), markups)
        )
    _record_source_versions(txn)


def _find_stale_prices(boards: DataFrame, markups: DataFrame) -> DataFrame:
    expected_price = add_markup(col("price"), col("markup"))
    return with_markup(boards, markups).filter(
        ~col("final_price").eqNullSafe(expected_price)
    )


def refresh_boards(store: Store) -> None:
    """Refresh the stored boards if they are stale."""
    with store.transaction() as txn:
        update_boards(txn)


def read_or_build_boards(snapshot: Snapshot) -> DataFrame:
    """Return the stored boards if they are current, otherwise build them from the history."""
    if boards_are_current(snapshot):
        return snapshot.read(BOARDS).select(*BOARD_COLUMNS)
    return build_boards(snapshot.read(HISTORY), snapshot.read(MARKUPS))
