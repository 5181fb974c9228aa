"""Parallel exponential smoothing that avoids processing a whole price history in a single task.

The recurrence is s = weight * price + (1 - weight) * s. Any segment of consecutive steps is thus an
affine map, `level * fading + gain`, whose decay factor (`fading`) and offset (`gain`) depend only
on that segment. These coefficients are computed for all segments in parallel, and only their
composition is sequential.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    first,
    floor,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.functions import col

from rateboard.functions.pricing import SELL
from rateboard.operators.ordering import BLOCK, with_time_blocks
from rateboard.operators.quotes import filter_positive_prices

# A segment ends before its decay factor falls below this, so dividing a price by it stays finite.
MIN_DECAY = 1e-250


def smooth(quotes: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute `smoothed_price`, the exponential moving average of each code's positive sell prices.

    The average is initialized with the code's first price.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")
    sells = filter_positive_prices(quotes, SELL).select("code", "event_time", "price")
    if weight == 1:
        return sells.withColumn("smoothed_price", col("price").cast("double"))
    # The join would infer this null filter on one side only, which would prevent shuffle reuse.
    blocks = with_time_blocks(sells).filter(
        col("code").isNotNull() & col(BLOCK).isNotNull()
    )
    coefficients = _with_cumulative_coefficients(blocks, weight)
    initial_level = col("levels")[col("stretch")]
    return coefficients.join(
        _compute_initial_levels(coefficients), ["code", BLOCK]
    ).select(
        *sells.columns,
        (initial_level * col("fading") + col("gain")).alias("smoothed_price"),
    )


def _with_cumulative_coefficients(sells: DataFrame, weight: float) -> DataFrame:
    """Split blocks into segments (`stretch`) and add cumulative `fading` and `gain` within each."""
    segment_size = math.floor(math.log(MIN_DECAY) / math.log1p(-weight))
    position = (
        row_number().over(Window.partitionBy("code", BLOCK).orderBy("event_time")) - 1
    )
    segmented = sells.withColumn("position", position).withColumns(
        {
            "stretch": floor(col("position") / segment_size).cast("int"),
            "fading": F.pow(1 - weight, col("position") % segment_size + 1),
        }
    )
    segment_window = Window.partitionBy("code", BLOCK, "stretch").orderBy("event_time")
    scaled_sum = F.sum(col("price").cast("double") / col("fading")).over(segment_window)
    return segmented.withColumn("gain", scaled_sum * col("fading") * weight)


def _apply_coefficients(level: Column, coefficients: Column) -> Column:
    return aggregate(coefficients, level, lambda acc, x: acc * x["fading"] + x["gain"])


def _compute_initial_levels(coefficients: DataFrame) -> DataFrame:
    """Return the initial level of each segment as a `levels` array per code and block."""
    segments = coefficients.groupBy("code", BLOCK, "stretch").agg(
        max_by("fading", "position").alias("fading"),
        max_by("gain", "position").alias("gain"),
        min_by("price", "position").alias("opening"),
    )
    blocks = segments.groupBy("code", BLOCK).agg(
        sort_array(collect_list(struct("stretch", "fading", "gain"))).alias("effects"),
        product("fading").alias("fading"),
        min_by("opening", "stretch").cast("double").alias("opening"),
    )
    window = Window.partitionBy("code").orderBy(BLOCK)
    block_coeffs = struct(
        "fading", _apply_coefficients(lit(0.0), col("effects")).alias("gain")
    )
    preceding = collect_list(block_coeffs).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded = blocks.withColumn(
        "level", _apply_coefficients(first("opening").over(window), preceding)
    )
    levels = transform(
        "effects",
        lambda _, i: _apply_coefficients(col("level"), F.slice("effects", 1, i)),
    )
    return seeded.select("code", BLOCK, levels.alias("levels"))
