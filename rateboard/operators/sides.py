"""Expansion of rows across all sides in use. Sides are not a fixed set: any string is valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, explode, lit, sequence

from rateboard.operators.ordering import with_row_numbers

# Maximum number of sides to inline as an array literal.
SIDE_COUNT_THRESHOLD = 100


def expand_sides(
    df: DataFrame, series: DataFrame, threshold: int = SIDE_COUNT_THRESHOLD
) -> DataFrame:
    """Cross join `df` with the distinct `side` values of `series`.

    Up to `threshold` sides are inlined as a literal. Beyond that, they are numbered and joined by
    number, which distributes the output evenly.
    """
    sides = series.select("side").distinct()
    side_values = [side for (side,) in sides.limit(threshold + 1).collect()]
    if len(side_values) <= threshold:
        return df.withColumn("side", explode(lit(side_values).cast("array<string>")))
    numbered_sides, side_count = with_row_numbers(sides, [asc("side")], "side_no")
    exploded = df.withColumn("side_no", explode(sequence(lit(1), lit(side_count))))
    return exploded.join(numbered_sides, "side_no").drop("side_no")
