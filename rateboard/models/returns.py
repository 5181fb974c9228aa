"""Compute the daily returns used to train the models, and their sensitivity to the dollar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, sqrt, try_divide
from pyspark.sql.functions import col

from rateboard.functions.codes import DOLLAR_CODE
from rateboard.operators.charts import get_daily_closes, log_return

# Larger absolute daily returns are treated as price errors and dropped.
MAX_RETURN = 0.5
# Instruments with fewer returns have too little history to model.
MIN_RETURNS = 20


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute each code's `day_return`, the log return of its sell close since the previous day."""
    day_return = log_return(col("close_price"), col("prev_close")).alias("day_return")
    returns = get_daily_closes(quotes).select("code", "quote_date", day_return)
    return returns.filter(F.abs("day_return") <= MAX_RETURN)


def fit_sensitivity(
    quotes: DataFrame, benchmark_code: str = DOLLAR_CODE, min_days: int = 10
) -> DataFrame:
    """Regress each code's returns on the benchmark's returns, with an intercept and a `slope`.

    `residual_sd` is computed directly from the residuals, so that a perfect fit gives 0.
    """
    benchmark_returns = compute_daily_returns(
        quotes.filter(col("code") == benchmark_code)
    ).select("quote_date", col("day_return").alias("lead"))
    instrument_returns = compute_daily_returns(
        quotes.filter(col("code") != benchmark_code)
    )
    # Safe to broadcast: the benchmark has at most one row per day, regardless of quote volume.
    paired_returns = instrument_returns.join(broadcast(benchmark_returns), "quote_date")
    code_window = Window.partitionBy("code")
    centred = paired_returns.withColumns(
        {
            "x": col("lead") - avg("lead").over(code_window),
            "y": col("day_return") - avg("day_return").over(code_window),
        }
    )
    x, y = col("x"), col("y")
    slope = try_divide(F.sum(x * y).over(code_window), F.sum(x * x).over(code_window))
    regression_stats = (
        centred.withColumn("slope", slope)
        .groupBy("code")
        .agg(
            count("*").alias("shared_days"),
            F.max("slope").alias("slope"),
            F.sum(F.pow(y - col("slope") * x, 2)).alias("squares"),
            (F.min("lead") < F.max("lead")).alias("lead_varies"),
        )
    )
    return regression_stats.filter(
        (col("shared_days") >= min_days) & col("lead_varies")
    ).select(
        "code",
        "shared_days",
        "slope",
        sqrt(try_divide("squares", col("shared_days") - 2)).alias("residual_sd"),
    )
