"""Data quality checks for the quote history and incoming rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rateboard.operators import audits
from rateboard.operators.keyed import key_violations
from rateboard.operators.quotes import TEXT_KEY
from rateboard.plans.scratch import create_empty_store
from rateboard.sources.inputs import Inputs
from rateboard.sources.tables import KEY_VIOLATIONS


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null and duplicate keys that appending unvalidated incoming rows would cause."""
    inputs = Inputs(spark, data_dir)
    history = inputs.table("quote_history")
    arrivals = inputs.table("quote_arrivals")
    report = key_violations(history, arrivals, TEXT_KEY)
    return create_empty_store(inputs).save(KEY_VIOLATIONS, report)


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per instrument with timestamp or price issues that affect the boards."""
    return audits.profile_data_quality(Inputs(spark, data_dir).history())


def text_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series where sorting timestamps as strings would put the wrong quote on the board."""
    return audits.find_text_order_errors(Inputs(spark, data_dir).history())


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming prices that an insert discards although they differ from the retained price."""
    inputs = Inputs(spark, data_dir)
    return audits.find_discarded_prices(inputs.quotes(), inputs.arrivals())


def quote_gaps(
    spark: SparkSession, data_dir: str, threshold: timedelta = audits.GAP_THRESHOLD
) -> DataFrame:
    """Find gaps longer than `threshold` in each series, including series that have gone stale."""
    return audits.find_quote_gaps(Inputs(spark, data_dir).quotes(), threshold)


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into runs of unchanged price, which also exposes frozen feeds."""
    return audits.unchanged_runs(Inputs(spark, data_dir).quotes())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against the median of neighbouring quotes, such as misplaced decimal points."""
    return audits.spikes(Inputs(spark, data_dir).quotes())
