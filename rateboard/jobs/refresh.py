"""End-to-end refresh: ingest polls, apply corrections, retention and markups, then publish."""

from fractions import Fraction

from pyspark.sql import DataFrame

from rateboard.jobs.boards import rebuild_boards
from rateboard.jobs.history import trim
from rateboard.jobs.ingest import merge_and_correct
from rateboard.jobs.markups import merge_requests
from rateboard.jobs.publish import publish_live_boards
from rateboard.operators.retention import KEPT_SHARE
from rateboard.session import side_by_side
from rateboard.sources.store import Store


def refresh(
    store: Store,
    polls: DataFrame,
    markup_requests: DataFrame,
    output_dir: str,
    run_id: str,
    share: Fraction = KEPT_SHARE,
) -> DataFrame:
    """Update all tables in a single commit, then publish and return both boards.

    Rerunning with the same `run_id` only republishes, so the history is not trimmed twice.
    """
    with store.transaction() as txn:
        if txn.claim(f"refresh:{run_id}"):
            with side_by_side(store.spark) as submit:
                submit(merge_requests, txn, markup_requests)
                submit(merge_and_correct, txn, polls)
            trim(txn, share)
            rebuild_boards(txn)
    return publish_live_boards(store, output_dir)
