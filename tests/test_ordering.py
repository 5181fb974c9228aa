from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, desc, lag, last, row_number
from pyspark.sql.functions import col

from rateboard.operators import ordering
from rateboard.operators.keyed import update_from
from rateboard.operators.ordering import (
    BLOCK,
    look_ahead,
    look_back,
    with_range_blocks,
    with_time_blocks,
)
from rateboard.operators.sides import expand_sides
from tests.support.rows import at, collect_sorted_rows, table


@pytest.fixture(scope="module")
def events(spark):
    """Return many weeks of events for one hot key and a few sparse keys, with some null values."""
    rng = Random(5)
    rows = [
        (key, at(hours=hour), rng.choice([None, None, 1, 2, 7]))
        for key, size in {"busy": 400, "sparse": 12, "pair": 2, "single": 1}.items()
        for hour in rng.sample(range(-2000, 2000), size)
    ]
    return table(spark, rows, "key string, event_time timestamp, value bigint")


@pytest.mark.parametrize(("scan", "direction"), [(look_back, asc), (look_ahead, desc)])
@pytest.mark.parametrize("by_range", [False, True])
def test_blockwise_running_aggregates_match_window_by_key(
    events, scan, direction, by_range
):
    blocks_df = (
        with_range_blocks(events, ["key", "event_time"])
        if by_range
        else with_time_blocks(events)
    )
    value = col("value")
    actual_df = scan(
        blocks_df,
        ["key"],
        ["event_time"],
        total=ordering.total(value),
        highest=ordering.preceding_max(value),
        lowest=ordering.preceding_min(value),
        adjacent=ordering.lag_value(value),
        known=ordering.last_non_null(value),
    )
    window = Window.partitionBy("key").orderBy(direction("event_time"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = (
        F.sum(value),
        F.max(value),
        F.min(value),
        last(value),
        last(value, True),
    )
    expected_df = events.select(
        "*",
        *(
            agg.over(preceding_window).alias(f"c{n}")
            for n, agg in enumerate(aggregates)
        ),
    )
    assert collect_sorted_rows(actual_df.drop(BLOCK)) == collect_sorted_rows(
        expected_df
    )


def test_range_blocks_split_hot_key(events):
    block_sizes_df = (
        with_range_blocks(events, ["key", "event_time"]).groupBy(BLOCK).count()
    )
    assert max(size for _, size in collect_sorted_rows(block_sizes_df)) < 200


def test_neighbour_values_cross_block_boundaries(events):
    actual_df = ordering.with_neighbour_values(
        with_time_blocks(events), ["key"], "event_time", "value", 2
    )
    window = Window.partitionBy("key").orderBy("event_time")
    expected_col = array(
        *(lag("value", offset).over(window) for offset in (-2, -1, 1, 2))
    )
    assert collect_sorted_rows(actual_df.drop(BLOCK)) == collect_sorted_rows(
        events.withColumn("plain", expected_col)
    )


def test_row_numbers_follow_sort_order(events):
    sort_order = [desc("value"), asc("key"), asc("event_time")]
    actual_df, count = ordering.with_row_numbers(events, sort_order, "number")
    expected_df = events.withColumn(
        "number", row_number().over(Window.orderBy(*sort_order))
    )
    assert (collect_sorted_rows(actual_df), count) == (
        collect_sorted_rows(expected_df),
        415,
    )


def test_update_writes_nulls_and_does_not_insert(spark):
    target_df = table(spark, [(1, 10), (2, 20), (3, 30)], "key int, value int")
    source_df = table(spark, [(1, None), (2, 21), (4, 41)], "key int, value int")
    assert collect_sorted_rows(update_from(target_df, source_df, ["key"])) == [
        (1, None),
        (2, 21),
        (3, 30),
    ]


@pytest.mark.parametrize("few", [2, 100])
def test_expand_sides_pairs_each_row_with_every_distinct_side(spark, few):
    codes_df = table(spark, [("A",), ("B",)], "code string")
    series_df = table(spark, [("buy",), ("",), ("sell",), ("buy",)], "side string")
    expected = [(code, side) for code in "AB" for side in ("", "buy", "sell")]
    assert (
        collect_sorted_rows(expand_sides(codes_df, series_df, few), "code", "side")
        == expected
    )
