"""Listings and exports of the quote history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rateboard.functions.codes import DOLLAR_CODE
from rateboard.functions.pricing import SELL
from rateboard.jobs.ingest import load_and_correct
from rateboard.jobs.publish import (
    publish_raw_listings,
    publish_raw_quotes,
    publish_records,
)
from rateboard.jobs.setup import import_history
from rateboard.operators import listings
from rateboard.operators.columns import union_by_name
from rateboard.operators.quotes import TEXT_KEY, align_sides, select_series
from rateboard.plans.scratch import create_empty_store
from rateboard.session import materialize, new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.streaming.runner import split_log


def instrument_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every instrument code in the history, including those with no valid rows."""
    codes = listings.get_instrument_codes(
        Inputs(spark, data_dir).table("quote_history")
    )
    return publish_records(codes, output_dir or new_work_path(spark, "instruments"))


def recent_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest 100 rows of the full history as they are stored."""
    recent = materialize(
        listings.get_recent_raw_rows(Inputs(spark, data_dir).history())
    )
    publish_raw_quotes(recent, output_dir or new_work_path(spark, "recent-quotes"))
    return recent


def history_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full raw history as JSON records, and read the files back losslessly."""
    history = Inputs(spark, data_dir).table("quote_history")
    exported = publish_raw_quotes(
        history, output_dir or new_work_path(spark, "history-export")
    )
    return exported.select(*TEXT_KEY, "price", "json_line")


def raw_store_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Load a store incrementally, then publish its codes and latest rows as raw text."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(inputs)
    import_history(store, inputs.history(), correct=True)
    for polls in split_log(inputs.table("feed_polls"), num_runs):
        load_and_correct(store, polls)
    codes, recent = publish_raw_listings(
        store.snapshot(), output_dir or new_work_path(spark, "raw")
    )
    published = {"instruments": codes, "recent": listings.get_recent_raw_rows(recent)}
    return union_by_name(
        df.select(lit(name).alias("listing"), "*") for name, df in published.items()
    )


def series_history(
    spark: SparkSession, data_dir: str, code: str = DOLLAR_CODE, side: str = SELL
) -> DataFrame:
    """Return the full price history of one instrument and side, e.g. for a chart."""
    return select_series(Inputs(spark, data_dir).quotes(), code, side)


def recency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every quote by recency, within its series and across the full history."""
    return listings.rank_by_recency(Inputs(spark, data_dir).quotes())


def aligned_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot buy and sell quotes into one row per instrument and time, keeping unmatched quotes."""
    return align_sides(Inputs(spark, data_dir).quotes())


def side_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every instrument with every side in use, to show missing series and markups."""
    inputs = Inputs(spark, data_dir)
    return listings.compute_series_coverage(inputs.quotes(), inputs.markups())


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every quoted instrument: its category, slug, board and active period."""
    return listings.describe_instruments(Inputs(spark, data_dir).quotes())
