"""Promotion queries: posts, toggles, current state and change history."""

from pyspark.sql import DataFrame, SparkSession
from rateboard.jobs.publish import publish_promotion
from rateboard.jobs.setup import import_promotions
from rateboard.plans.scratch import create_empty_store
from rateboard.session import materialize, new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.sources.store import Store
from rateboard.sources.tables import PROMOTION_LOG, PROMOTIONS


def _create_store_with_promotions(inputs: Inputs) -> Store:
    store = create_empty_store(inputs)
    import_promotions(store, inputs.table("promotions"))
    return store
