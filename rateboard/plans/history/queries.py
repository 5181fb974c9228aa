"""Jobs on the stored history. Each returns the resulting stored table."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rateboard.functions.times import format_feed_time
from rateboard.jobs import upkeep
from rateboard.jobs.setup import (
    import_history,
    import_markups,
    import_promotions,
    initialize_store,
)
from rateboard.operators.columns import union_by_name
from rateboard.operators.corrections import copy_alias_prices, mirror_sells
from rateboard.operators.quotes import KEY, SERIES
from rateboard.plans.scratch import create_empty_store, create_store_with_quotes
from rateboard.sources.database import FETCH_SIZE, Database, get_database_url
from rateboard.sources.inputs import Inputs
from rateboard.sources.tables import HISTORY, MARKUPS, REPAIR_LOG
from rateboard.streaming.runner import split_log

FIRST_CLEANUP_TIME = datetime(2024, 2, 19, tzinfo=UTC)
SECOND_CLEANUP_TIME = datetime(2024, 2, 22, tzinfo=UTC)
VACUUM_TIME = datetime(2024, 2, 22, 12, tzinfo=UTC)


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a markups-only store twice to simulate a restart, and return its markups."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_markups(store, inputs.table("markups"))
    initialize_store(store)
    initialize_store(store)
    return store.read(MARKUPS).select(*SERIES, "markup")


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw history into a typed, date-partitioned table, quarantining invalid timestamps."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_history(store, inputs.history())
    last_update = format_feed_time(col("event_time")).alias("last_update")
    return store.read(HISTORY).select(*KEY, last_update, "quote_date", "price")


def alias_price_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source instrument's buy and sell prices to its alias at matching timestamps."""
    return _store_corrected(Inputs(spark, data_dir), copy_alias_prices)


def mirror_sell_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every buy price with the sell price of the same instrument and timestamp."""
    return _store_corrected(Inputs(spark, data_dir), mirror_sells)


def _store_corrected(
    inputs: Inputs, correct_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stored = create_empty_store(inputs).save(HISTORY, correct_fn(inputs.quotes()))
    return stored.select(*KEY, "price", _was_corrected().alias("copied"))


def _was_corrected() -> Column:
    return col("correction").isNotNull()
