"""Recovery of quarantined rows whose timestamps use an alternative format."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.functions import col

from rateboard.functions.times import normalize_feed_time
from rateboard.operators.keyed import semi_join
from rateboard.operators.quotes import KEY, with_event_time, with_typed_values

RESTORED = "restored"
DUPLICATE = "duplicate"
UNREADABLE = "unreadable"


def reparse_rejected_rows(rejected: DataFrame) -> DataFrame:
    """Reparse raw rows with lenient timestamp parsing, leaving `last_update` unchanged."""
    return with_typed_values(
        with_event_time(rejected, normalize_feed_time(col("last_update")))
    )


def with_repair_outcome(reparsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an `outcome` that classifies each reparsed row as restored, duplicate or unreadable.

    Stored quotes take precedence. If several rows parse to the same new key, the one with the
    lexicographically smallest `last_update` is restored.
    """
    existing_keys = semi_join(stored, reparsed, KEY).select(
        *KEY, lit(True).alias("taken")
    )
    is_first = col("last_update") == F.min("last_update").over(Window.partitionBy(*KEY))
    outcome = when(col("taken").isNull() & is_first, RESTORED).otherwise(DUPLICATE)
    valid = reparsed.filter(col("event_time").isNotNull()).join(
        existing_keys, KEY, "left"
    )
    invalid = reparsed.filter(col("event_time").isNull()).withColumn(
        "outcome", lit(UNREADABLE)
    )
    return valid.withColumn("outcome", outcome).drop("taken").unionByName(invalid)
