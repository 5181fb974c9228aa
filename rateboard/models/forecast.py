"""Forecast each instrument's next daily return from its lagged returns."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, sqrt
from pyspark.sql.functions import col

from rateboard.functions.numbers import or_zero
from rateboard.operators.charts import lag_consecutive_days

FEATURES = ("one_back", "two_back", "three_back")
TARGET = "actual_return"

# The number of lags is selected on a validation period just before the split. Extra lags must reduce
# the validation error by the MIN_IMPROVEMENT fraction plus a noise margin based on the sample size.
VALIDATION_SPAN = timedelta(days=60)
MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class Forecaster:
    """A linear autoregressive model shared by all instruments, so it also applies to new ones."""

    weights: tuple[float, ...]

    def predict(self) -> Column:
        terms = (
            col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=False)
        )
        return sum(terms, lit(0.0))


def build_lag_features(returns: DataFrame) -> DataFrame:
    """Add three daily lags, dropping rows without the first and filling other missing lags with 0."""
    lags = (
        lag_consecutive_days("day_return", days).alias(name)
        for days, name in enumerate(FEATURES, 1)
    )
    lagged = returns.select(
        "code", "quote_date", col("day_return").alias(TARGET), *lags
    )
    return lagged.filter(col(FEATURES[0]).isNotNull()).fillna(0.0, FEATURES)


def train(examples: DataFrame, before: date) -> Forecaster:
    """Fit by least squares on the examples before a cutoff, summing cross products in one pass."""
    columns = (*FEATURES, TARGET)
    cross_products = array(
        *(F.sum(col(left) * col(right)) for left in columns for right in columns)
    )
    is_validation = col("quote_date") >= before - VALIDATION_SPAN
    split_stats = (
        examples.filter(col("quote_date") < before)
        .groupBy(is_validation)
        .agg(F.count("*"), cross_products)
    )
    grams = {split: np.zeros((len(columns), len(columns))) for split in (False, True)}
    counts = dict.fromkeys(grams, 0)
    for split, count, values in split_stats.collect():
        counts[split], grams[split] = count, np.reshape(values, grams[split].shape)

    errors = {
        n: _squared_error(_solve_least_squares(grams[False], n), grams[True])
        for n in range(1, len(columns))
    }
    best_n_lags = min(errors, key=errors.get)
    noise_margin = (1 + min(counts.values())) ** -0.5
    n_lags = (
        best_n_lags
        if errors[best_n_lags] < (1 - MIN_IMPROVEMENT - noise_margin) * errors[1]
        else 1
    )
    return Forecaster(
        tuple(map(float, _solve_least_squares(grams[False] + grams[True], n_lags)))
    )


def _solve_least_squares(gram_matrix: np.ndarray, n_lags: int) -> np.ndarray:
    return np.linalg.lstsq(
        gram_matrix[:n_lags, :n_lags], gram_matrix[:n_lags, -1], rcond=1e-10
    )[0]


def _squared_error(weights: np.ndarray, gram_matrix: np.ndarray) -> float:
    residual_weights = np.zeros(len(gram_matrix))
    residual_weights[: len(weights)], residual_weights[-1] = -weights, 1
    return float(residual_weights @ gram_matrix @ residual_weights)


def forecast(examples: DataFrame, model: Forecaster, since: date) -> DataFrame:
    """Predict returns for the examples dated on or after `since`."""
    test_examples = examples.filter(col("quote_date") >= since)
    return test_examples.select(
        "code", "quote_date", TARGET, model.predict().alias("predicted_return")
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a baseline that always predicts a zero return."""

    def root_mean_square(value: Column) -> Column:
        return sqrt(or_zero(avg(value * value)))

    return forecasts.agg(
        F.count("*").alias("forecasts"),
        root_mean_square(col(TARGET) - col("predicted_return")).alias("rmse"),
        root_mean_square(col(TARGET)).alias("rmse_of_no_move"),
    )
