"""Initialize a store and import data from tables with all-string columns."""

from pyspark.sql import DataFrame, SparkSession

from rateboard.functions.pricing import BUY, SELL
from rateboard.jobs.ingest import FIRST_CORRECTION, overwrite_corrected_history
from rateboard.operators.keyed import anti_join
from rateboard.operators.markups import parse_markups
from rateboard.operators.quotes import KEY, parse_quotes, filter_invalid_times
from rateboard.session import side_by_side
from rateboard.sources.literals import literal_table
from rateboard.sources.store import Store
from rateboard.sources.tables import HISTORY, MARKUPS, PROMOTIONS, REJECTED_HISTORY

# Initial (buy, sell) markups for a new rate board.
DEFAULT_MARKUPS = {
    "USDIRR": (200, 200),
    "EURIRR": (200, 150),
    "TRYIRR": (200, 150),
    "GBPIRR": (200, 150),
    "CHFIRR": (200, 150),
    "AUDIRR": (200, 150),
    "CADIRR": (200, 150),
    "USDIRRt": (200, 150),
}


def build_default_markups(spark: SparkSession) -> DataFrame:
    rows = [
        (code, side, markup)
        for code, markups in DEFAULT_MARKUPS.items()
        for side, markup in zip((BUY, SELL), markups, strict=True)
    ]
    return literal_table(spark, rows, ["code", "side", "markup"])


def initialize_store(store: Store) -> None:
    """Create the three main tables if they do not exist and insert any missing default markups."""
    with store.transaction() as txn:
        for table in (HISTORY, MARKUPS, PROMOTIONS):
            txn.create(table)
        txn.insert(MARKUPS, build_default_markups(store.spark))


def import_history(store: Store, history: DataFrame, correct: bool = False) -> None:
    """Import string-typed quotes into the typed history and quarantine rows with invalid times.

    If `correct` is set, corrections are applied on import so that the first load does not have to
    rewrite the history.
    """
    with store.transaction() as txn, side_by_side(store.spark) as submit:
        submit(txn.insert, REJECTED_HISTORY, filter_invalid_times(history))
        if correct:
            quotes = parse_quotes(history)
            # Skip an empty history, which would only add null columns to the shuffle and sort.
            if txn.segments(HISTORY):
                existing_quotes = txn.read(HISTORY)
                new_quotes = anti_join(quotes, existing_quotes, KEY)
                quotes = existing_quotes.unionByName(
                    new_quotes, allowMissingColumns=True
                )
            overwrite_corrected_history(txn, quotes)
            txn.claim(FIRST_CORRECTION)
        else:
            txn.insert(HISTORY, parse_quotes(history), bulk=True)


def import_markups(store: Store, markups: DataFrame) -> None:
    """Parse and insert string-typed markups, skipping (code, side) keys that already exist."""
    with store.transaction() as txn:
        txn.insert(MARKUPS, parse_markups(markups))


def import_promotions(store: Store, promotions: DataFrame) -> None:
    """Insert promotions, skipping keys that already exist."""
    with store.transaction() as txn:
        txn.insert(PROMOTIONS, promotions)
