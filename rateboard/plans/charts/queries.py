"""Time-series price aggregations."""

from pyspark.sql import DataFrame, SparkSession

from rateboard.operators import charts
from rateboard.operators.smoothing import smooth
from rateboard.plans.scratch import create_empty_store
from rateboard.sources.inputs import Inputs
from rateboard.sources.tables import DAILY_CANDLES


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily OHLC candles per series, so charts remain available after retention cleanup."""
    inputs = Inputs(spark, data_dir)
    return create_empty_store(inputs).save(
        DAILY_CANDLES, charts.candles(inputs.quotes())
    )


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed spread with the customer-facing spread per instrument and day."""
    inputs = Inputs(spark, data_dir)
    return charts.compute_daily_spreads(inputs.quotes(), inputs.markups())


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price per series, avoiding bias from quote bursts."""
    return charts.time_weighted_means(Inputs(spark, data_dir).quotes())


def rolling_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's rolling 24-hour low, high and mean at every sell quote."""
    return charts.compute_rolling_24h_stats(Inputs(spark, data_dir).quotes())


def smoothed_prices(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Exponentially smooth each instrument's sell price history, for a more stable board price."""
    return smooth(Inputs(spark, data_dir).quotes(), weight)


def monthly_price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's monthly volatility and maximum drawdown, as a guide for markups."""
    return charts.compute_monthly_risk(Inputs(spark, data_dir).quotes())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top five movers within assets, gold and parity."""
    return charts.rank_top_movers(Inputs(spark, data_dir).quotes())
