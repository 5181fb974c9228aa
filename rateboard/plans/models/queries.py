"""Models fitted on historical daily returns and price levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rateboard.models import forecast
from rateboard.models.clusters import cluster_instruments
from rateboard.models.returns import compute_daily_returns, fit_sensitivity
from rateboard.models.screening import fit_price_profiles, score_arrivals
from rateboard.models.similarity import find_nearest_instruments
from rateboard.session import materialize, new_work_path
from rateboard.sources.exports import export_json
from rateboard.sources.inputs import Inputs

FIRST_FORECAST_DAY = date(2024, 1, 1)


def similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five nearest neighbors by returns, as fallbacks for a stale feed."""
    return find_nearest_instruments(
        compute_daily_returns(Inputs(spark, data_dir).quotes())
    )


def dollar_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each instrument's daily returns to those of USDIRR."""
    return fit_sensitivity(Inputs(spark, data_dir).quotes())


def next_return_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Train on daily returns before `split_date`, forecast the rest, and publish the error."""
    features = materialize(
        forecast.build_lag_features(
            compute_daily_returns(Inputs(spark, data_dir).quotes())
        )
    )
    forecasts = forecast.forecast(
        features, forecast.train(features, before=split_date), since=split_date
    )
    export_json(
        forecast.forecast_error(forecasts),
        output_dir or new_work_path(spark, "forecast-error"),
    )
    return forecasts


def instrument_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments by price behavior so that markups can be set per cluster."""
    return cluster_instruments(compute_daily_returns(Inputs(spark, data_dir).quotes()))


def bad_quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for incoming quotes based on each instrument's price history."""
    inputs = Inputs(spark, data_dir)
    return score_arrivals(
        inputs.table("quote_arrivals"), fit_price_profiles(inputs.quotes())
    )
