"""Approximate nearest neighbour search for instruments with similar returns.

Vectors that share the same nearest *pivots* (a few sampled vectors) tend to be close to each other.
To avoid comparing all pairs, vectors are sorted by their nearest pivots and split into equal-sized
blocks, and each block is searched exactly. Block size stays bounded even if many instruments are
similar. The search repeats with new pivots until it reaches the target accuracy on a validation
sample whose exact neighbours are known.
"""

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    desc,
    floor,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    xxhash64,
)
from pyspark.sql.functions import col

from rateboard.models.cosines import find_top_k_matches, compute_pivot_sort_keys
from rateboard.models.returns import MIN_RETURNS
from rateboard.operators.ordering import with_row_numbers
from rateboard.session import materialize
from rateboard.sources.literals import empty_table

log = logging.getLogger(__name__)

VECTOR_SCHEMA = "code string, days array<int>, weights array<double>"
MATCH_SCHEMA = "code string, neighbour string, similarity double"

# Block size doubles with each pass, since matrix multiplication is cheap compared with a shuffle.
INITIAL_BLOCK_ROWS = 64
MAX_BLOCK_ROWS = 2048
ORDERS_PER_PASS = 6
PIVOTS_PER_BLOCK = 4
MAX_PIVOTS_PER_ORDER = 512
MAX_PASSES = 30

# The search stops once a TARGET_ACCURACY fraction of the neighbours found for the validation sample
# score at least the exact k-th similarity minus TOLERANCE.
VALIDATION_SAMPLE_SIZE = 200
TARGET_ACCURACY = 0.96
TOLERANCE = 0.05


def build_unit_vectors(returns: DataFrame) -> DataFrame:
    """Build an L2-normalised return vector per code, with at most one element per calendar day.

    Codes with fewer than `MIN_RETURNS` returns, or with only zero returns, are excluded.
    """
    daily_return = struct(unix_date("quote_date").alias("day"), "day_return")
    grouped = returns.groupBy("code").agg(
        sort_array(collect_list(daily_return)).alias("moves"),
        sqrt(F.sum(F.pow("day_return", 2))).alias("length"),
    )
    return grouped.where((F.size("moves") >= MIN_RETURNS) & (col("length") > 0)).select(
        "code",
        col("moves.day").alias("days"),
        transform("moves.day_return", lambda value: value / col("length")).alias(
            "weights"
        ),
    )


def find_nearest_instruments(
    returns: DataFrame, count: int = 5, block_rows: int = INITIAL_BLOCK_ROWS
) -> DataFrame:
    """Find `count` nearest neighbours per eligible code, ranked by cosine similarity of returns.

    Similarities are exact, but the search may miss a closer neighbour. If it does not reach
    `TARGET_ACCURACY`, it raises `RuntimeError` instead of returning a less accurate result.
    """
    if not count < block_rows <= MAX_BLOCK_ROWS:
        raise ValueError(f"block_rows must be above count and at most {MAX_BLOCK_ROWS}")
    vectors = materialize(build_unit_vectors(returns))
    size = vectors.count()
    top_k = empty_table(returns.sparkSession, MATCH_SCHEMA)
    if size < 2:
        return _keep_top_k_neighbours(top_k, count)

    ground_truth = materialize(_compute_exact_kth_similarities(vectors, count))
    for seed in range(MAX_PASSES):
        num_blocks = max(1, size // min(block_rows * 2**seed, MAX_BLOCK_ROWS))
        matches = _search_blocks(
            _partition_into_blocks(vectors, size, num_blocks, seed), count
        )
        top_k = materialize(
            _keep_top_k_neighbours(matches.unionByName(top_k.drop("place")), count)
        )
        accuracy = _estimate_accuracy(top_k, ground_truth)
        log.info("similarity search, pass %d: sample accuracy %.3f", seed + 1, accuracy)
        if accuracy >= TARGET_ACCURACY:
            return top_k
    raise RuntimeError(
        f"the search is only {accuracy:.1%} accurate after {MAX_PASSES} passes"
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pd.DataFrame:
    sample = vectors.orderBy(xxhash64("code", lit(seed)), "code").limit(sample_size)
    return pd.DataFrame(
        [tuple(row) for row in sample.collect()], columns=vectors.columns
    )


def _partition_into_blocks(
    vectors: DataFrame, size: int, num_blocks: int, seed: int
) -> DataFrame:
    """Return each vector once per sort order, with its block ID in `part`."""
    num_orders = min(ORDERS_PER_PASS, size)
    num_pivots = num_orders * min(PIVOTS_PER_BLOCK * num_blocks, MAX_PIVOTS_PER_ORDER)
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _sample_vectors(vectors, num_pivots, seed)
    )

    def add_sort_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from compute_pivot_sort_keys(batch, pivots.value, num_orders)

    keyed = vectors.mapInPandas(
        add_sort_keys, f"{VECTOR_SCHEMA}, order int, pivots array<int>"
    )
    sort_keys = [
        col("order"),
        col("pivots"),
        xxhash64("code", "order", lit(seed)),
        col("code"),
    ]
    numbered, _ = with_row_numbers(keyed, sort_keys, "no")
    block = floor((col("no") - 1) % size / size * num_blocks)
    return numbered.select(
        *vectors.columns, (col("order") * num_blocks + block).alias("part")
    )


def _search_blocks(blocks: DataFrame, count: int) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        return find_top_k_matches(block, block, count)

    return blocks.groupBy("part").applyInPandas(search_block, MATCH_SCHEMA)


def _keep_top_k_neighbours(matches: DataFrame, count: int) -> DataFrame:
    """Deduplicate matches and keep the `count` most similar neighbours per code."""
    deduplicated = matches.groupBy("code", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    rank_window = Window.partitionBy("code").orderBy(desc("similarity"), "neighbour")
    ranked = deduplicated.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") <= count).select(
        "code", col("place").cast("long"), "neighbour", "similarity"
    )


def _compute_exact_kth_similarities(vectors: DataFrame, count: int) -> DataFrame:
    """Run an exact search for a sample of codes and return each one's lowest top-k similarity."""
    sample = vectors.sparkSession.sparkContext.broadcast(
        _sample_vectors(vectors, VALIDATION_SAMPLE_SIZE, -1)
    )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield find_top_k_matches(sample.value, batch, count)

    exact_top_k = _keep_top_k_neighbours(
        vectors.mapInPandas(search_batches, MATCH_SCHEMA), count
    )
    return exact_top_k.groupBy("code").agg(F.min("similarity").alias("true_last"))


def _estimate_accuracy(top_k: DataFrame, ground_truth: DataFrame) -> float:
    within_tolerance = col("similarity") >= col("true_last") - TOLERANCE
    return (
        top_k.join(ground_truth, "code")
        .agg(avg(within_tolerance.cast("double")))
        .first()[0]
    )
