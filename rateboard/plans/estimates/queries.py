"""Approximate queries for metrics that do not need exact results."""

from pyspark.sql import DataFrame, SparkSession

from rateboard.operators import estimates
from rateboard.sources.inputs import Inputs


def approx_retention_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff times for retaining various fractions of the history."""
    return estimates.estimate_retention_cutoffs(Inputs(spark, data_dir).quotes())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price quantiles per instrument, giving a range robust to outliers."""
    return estimates.estimate_monthly_price_quantiles(Inputs(spark, data_dir).quotes())


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quote arrival latency, to decide how long a load must accept late-arriving rows."""
    return estimates.estimate_arrival_delays(Inputs(spark, data_dir).arrivals())


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of quoted instruments per day and over the trailing 30 days."""
    return estimates.estimate_active_instruments(Inputs(spark, data_dir).quotes())
