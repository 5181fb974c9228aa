"""Cross-rate, arbitrage and connectivity analysis of the quoted currency pairs."""

from pyspark.sql import DataFrame, SparkSession

from rateboard.operators import currencies
from rateboard.sources.inputs import Inputs


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cross rate against the rate implied by its currencies' IRR prices at that time."""
    return currencies.check_cross_rates(Inputs(spark, data_dir).quotes())


def arbitrage_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangular arbitrage opportunities at the latest quotes."""
    return currencies.find_arbitrage_cycles(Inputs(spark, data_dir).quotes())


def implied_local_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every currency in IRR along the shortest path of quoted pairs."""
    return currencies.compute_implied_prices(Inputs(spark, data_dir).quotes())


def currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the currency graph, to identify unreachable currencies."""
    return currencies.group_connected_currencies(Inputs(spark, data_dir).quotes())
