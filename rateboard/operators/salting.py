"""Salted joins for attaching group aggregates and lookup tables to rows with skewed keys.

Spark splits a skewed join partition only if both sides come directly from a shuffle, which an
aggregate on the join key does not. Instead, each row gets a *salt*, and each group's aggregate is
replicated only to the salts present in that group. Single-row groups need no replication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from rateboard.session import materialize

SALT = "salt"
SALTS = 256
LOOKUP_REPLICATION_FACTOR = 64
# Maximum number of hot keys to salt. Any other key then has less than 0.1% of the rows.
BUSY_KEYS = 1000


def salted(df: DataFrame, *salt_cols: str) -> DataFrame:
    """Add a salt by hashing `salt_cols`, which should vary within a group."""
    return df.withColumn(SALT, pmod(xxhash64(*salt_cols), lit(SALTS)).cast("int"))


def aggregate_salted(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate salted rows into one row per key, collecting the key's distinct salts."""
    return df.groupBy(*key).agg(*aggregates, collect_set(SALT).alias(SALT))


def join_salted_aggregates(
    df: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group aggregates on key and salt, then drop the salt."""
    return df.join(aggregated.withColumn(SALT, explode(SALT)), [*key, SALT], how).drop(
        SALT
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, equivalent to an unordered window over `key`."""
    salted_df = salted(df, *df.columns)
    return join_salted_aggregates(
        salted_df, aggregate_salted(salted_df, key, *aggregates), key
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a much smaller lookup table.

    The lookup table is broadcast if its size as JSON is within the session's broadcast threshold.
    Otherwise it is shuffled, and hot keys are salted with a hash of `salt_by`.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return df.join(broadcast(lookup), list(key), how)
    salt = pmod(F.hash(salt_by), lit(LOOKUP_REPLICATION_FACTOR))
    return join_skewed(df, lookup, key, salt, how).drop(SALT)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size, replicating its rows only for hot keys.

    A first pass counts the rows per key. Hot keys are then split by the integer `salt`, while all
    other keys get a constant salt. The result is partitioned by key and `SALT`.
    """
    salt = salt.cast("int")
    key_stats = df.groupBy(*key).agg(
        count("*").alias("_rows"),
        F.min(salt).alias("_first"),
        F.max(salt).alias("_last"),
    )
    # Cap the salt range so that a key never has more replicas than rows.
    max_salt = (
        least("_last", col("_first") + col("_rows") - 1).cast("int").alias("_last")
    )
    hot_keys = (
        key_stats.orderBy(desc("_rows"))
        .limit(BUSY_KEYS)
        .select(*key, "_first", max_salt)
    )
    broadcast_keys = broadcast(materialize(hot_keys))

    def with_salt(table: DataFrame, value: Column) -> DataFrame:
        return (
            table.join(broadcast_keys, list(key), "left")
            .withColumn(SALT, value)
            .drop("_first", "_last")
        )

    is_hot_key = col("_first").isNotNull()
    row_salt = when(is_hot_key, greatest("_first", least(salt, "_last"))).otherwise(0)
    all_salts = when(is_hot_key, sequence("_first", "_last")).otherwise(array(lit(0)))
    replicated = with_salt(lookup, explode(all_salts))
    # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast.
    return with_salt(df, row_salt).join(replicated.hint("merge"), [*key, SALT], how)
