"""Primary key operations on DataFrames: deduplication, updates and constraint checks."""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    max_by,
    min_by,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from rateboard.operators.columns import with_column_evaluated_once
from rateboard.operators.ordering import sort_key

# The bitmap filter uses one 64-bit word per key, capped at this many words (1 MB).
FILTER_WORDS = 2**17

# The Bloom filter uses one 64-bit word per four keys, grouped into pages and capped at 32 MB.
KEYS_PER_WORD = 4
PAGE_WORDS = 2**8
SIEVE_PAGES = 2**14

# Target number of rows per task when counting keys.
ROWS_PER_TASK = 1_000_000


class BloomFilterSplit(NamedTuple):
    """Rows that may match a set of keys (`suspects`) and rows that definitely do not (`others`)."""

    suspects: DataFrame
    others: DataFrame


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key in the given order.

    Uses an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, key, order, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key in the given order."""
    return _deduplicate_by_key(df, key, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    ordering = sort_key(order)
    value_cols = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(
        *(agg_func(name, ordering).alias(name) for name in value_cols)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is in `keys_df`."""
    return df.join(keys_df.select(*key), list(key), "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is not in `keys_df`."""
    return df.join(keys_df.select(*key), list(key), "left_anti")


def build_bitmap_filter(keys_df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate that matches every key in `keys_df`, with few false positives.

    It tests one bit of a bounded-size bitmap, so it can prefilter a large table before a join.
    """
    num_words = min(keys_df.count(), FILTER_WORDS)
    if not num_words:
        return lit(False)
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(num_words)).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58)
    )
    words_by_index = dict(keys_df.groupBy(word_index).agg(bit_or(bit_mask)).collect())
    bitmap_json = json.dumps(
        [words_by_index.get(index, 0) for index in range(num_words)]
    )
    return (
        from_json(lit(bitmap_json), "array<bigint>")[word_index].bitwiseAND(bit_mask)
        != 0
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> BloomFilterSplit:
    """Split a large table without shuffling it, so only possible matches need joining to `keys_df`.

    The Bloom filter is stored in a broadcast table and holds more keys than `build_bitmap_filter`.
    Its size is capped: beyond 17 million keys the false positive rate rises, but there are never
    false negatives.
    """
    num_pages = min(ceil(keys_df.count() / (KEYS_PER_WORD * PAGE_WORDS)), SIEVE_PAGES)
    if not num_pages:
        return BloomFilterSplit(df.limit(0), df)
    # Cast to the types in `df`, because equal values of different types hash differently.
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))
    word_index = pmod(col("_digest"), lit(num_pages * PAGE_WORDS))
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int((_digest >> {shift}) & 63))" for shift in (46, 52, 58)
        )
    )

    key_masks = keys_df.select(key_hash.alias("_digest")).select(
        word_index.alias("word"), bit_mask.alias("bits")
    )
    zero_words = df.sparkSession.range(num_pages * PAGE_WORDS, numPartitions=1).select(
        "id", lit(0)
    )
    words = (
        key_masks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = words.groupBy((col("word") % num_pages).alias("_page")).agg(
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
    )

    hashed = df.withColumn("_digest", key_hash)
    joined = hashed.join(
        broadcast(bloom_filter), word_index % num_pages == col("_page"), "left"
    )
    might_match = (
        col("_words")[(word_index / num_pages).cast("int")].bitwiseAND(bit_mask)
        == bit_mask
    )
    candidates, unmatched = (
        joined.filter(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )
    # The generator stops Spark from pushing a later semi or anti join below the Bloom filter.
    return BloomFilterSplit(
        with_column_evaluated_once(candidates, key[0], col(key[0])), unmatched
    )


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows of `batch` whose key is not in the much larger `existing` table.

    A plain anti join can only broadcast its right side, so it would shuffle all of `existing`.
    Instead, `existing` is prefiltered with a Bloom filter of the batch's keys, which works even if
    the batch is too large to broadcast.
    """
    return anti_join(
        batch, split_by_bloom_filter(existing, batch, key).suspects.hint("merge"), key
    )


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update rows in `target` with the non-key columns of the matching `source` row.

    Nulls in a matching row also overwrite target values. Keys in `source` must be unique.
    """
    update_cols = [name for name in source.columns if name not in key]
    updates = source.select(*key, struct(*update_cols).alias("match"))
    assignments = {
        name: when(col("match").isNotNull(), col("match")[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        target.join(updates, list(key), "left")
        .withColumns(assignments)
        .select(*target.columns)
    )


def key_violations(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that would be null or duplicated if `incoming` were appended to `existing`.

    Incoming keys may have many duplicates, so they are pre-aggregated before the shuffle. For
    existing keys that would only waste memory, so they are repartitioned first, with the number of
    partitions scaled to the row count.
    """
    required_partitions = ceil((existing.count() + incoming.count()) / ROWS_PER_TASK)
    num_partitions = max(
        required_partitions, existing.sparkSession.sparkContext.defaultParallelism
    )
    all_keys = existing.select(
        *key, lit(1).alias("rows"), lit(1).alias("stored")
    ).unionByName(
        incoming.groupBy(*key).agg(count("*").alias("rows"), lit(0).alias("stored"))
    )
    key_counts = (
        all_keys.repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(F.sum("rows").alias("row_count"), F.sum("stored").alias("stored_rows"))
    )
    has_null = reduce(or_, (col(name).isNull() for name in key))
    violation = when(has_null, "not_null").when(col("row_count") > 1, "primary_key")
    return key_counts.select(
        *key, violation.alias("violation"), "row_count", "stored_rows"
    ).filter(col("violation").isNotNull())
