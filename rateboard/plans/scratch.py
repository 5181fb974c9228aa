"""Scratch stores for queries that run a job once against the input tables."""

from rateboard.session import new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.sources.store import Store
from rateboard.sources.tables import HISTORY


def create_empty_store(inputs: Inputs) -> Store:
    """Create an empty store in the shared folder."""
    return Store(inputs.spark, new_work_path(inputs.spark, "store"))


def create_store_with_quotes(inputs: Inputs) -> Store:
    """Create a store and load the input quotes into its history table."""
    store = create_empty_store(inputs)
    with store.transaction() as txn:
        txn.append(HISTORY, inputs.quotes(), bulk=True)
    return store
