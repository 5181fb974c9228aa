"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lit, rand, when
from pyspark.sql.functions import col

from rateboard.models.screening import fit_price_profiles, score_arrivals
from rateboard.operators import audits, boards, charts, corrections, display
from rateboard.operators.markups import with_markup
from rateboard.operators.quotes import (
    first_arrivals,
    get_latest_quotes,
    select_series,
    with_previous_quote,
)
from rateboard.operators.salting import with_group_aggregates
from rateboard.operators.smoothing import smooth
from rateboard.sources.inputs import Inputs
from rateboard.streaming.alerts import get_successive_quotes
from tests.support.rows import collect_sorted_rows, table
from tests.support.settings import session_settings


@pytest.fixture
def inputs(spark, sample_dir):
    """Yield the sample tables with auto-broadcast and AQE off, so they are planned as if large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield Inputs(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_price_board_pushes_down_filter_and_limits_before_shuffle(inputs, plan_of):
    plan = plan_of(boards.build_price_board(inputs.newest_quotes(), inputs.markups()))
    assert plan.count("StringContains(code,IRR)") == 2
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*2, Partial", plan
    )
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan


def test_select_series_pushes_down_filters_and_parses_timestamp_once(inputs, plan_of):
    plan = plan_of(select_series(inputs.quotes(), "USDIRR", "sell"))
    assert "EqualTo(code,USDIRR)" in plan and "EqualTo(side,sell)" in plan
    assert plan.count("timestamp_seconds") == 1 and "Exchange" not in plan


def test_both_corrections_share_one_scan_and_one_shuffle(inputs, plan_of):
    plan = plan_of(corrections.correct_prices(inputs.quotes()))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort ")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "operator",
    [smooth, audits.spikes, audits.unchanged_runs, charts.time_weighted_means],
)
def test_block_operators_scan_history_once(inputs, plan_of, operator):
    plan = plan_of(operator(inputs.quotes()))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_quotes_are_shuffled_by_series_and_block(inputs, plan_of):
    plan = plan_of(with_previous_quote(inputs.quotes()))
    last_shuffle = re.search(r"Exchange hashpartitioning\((.*)\)", plan)[1]
    assert re.findall(r"(\w+)#", last_shuffle) == ["code", "side", "block"]


def test_skew_join_splits_hot_key_when_markups_are_too_large_to_broadcast(
    spark, plan_of
):
    code = (
        when(col("id") % 3 == 0, "USDIRR")
        .otherwise(col("id").cast("string"))
        .alias("code")
    )
    quotes_df = spark.range(0, 6000, 1, 4).select(
        code, lit("buy").alias("side"), rand(1)
    )
    markups_df = table(
        spark, [("USDIRR", "buy", 5)], "code string, side string, markup int"
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        joined_df = with_markup(quotes_df, markups_df)
        assert len(joined_df.collect()) == 6000
        assert "skew=true" in plan_of(joined_df)


def test_group_aggregates_are_joined_back_on_key_and_salt(inputs, plan_of):
    actual_df = with_group_aggregates(
        inputs.quotes(), ["code"], count("*").alias("quotes")
    )
    assert re.search(r"SortMergeJoin \[code#\d+, salt#\d+\]", plan_of(actual_df))
    expected_df = inputs.quotes().withColumn(
        "quotes", count("*").over(Window.partitionBy("code"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("operator", [display.display_history, boards.change_history])
def test_history_is_scanned_once_and_markup_join_is_salted(inputs, plan_of, operator):
    result_df = operator(inputs.quotes(), inputs.markups())
    plan = plan_of(result_df)
    assert plan.count("quote_history.parquet") == 1
    assert re.search(r"SortMergeJoin \[code#\d+, side#\d+, salt#\d+\]", plan)
    with session_settings(
        inputs.spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        broadcast_join_rows = collect_sorted_rows(
            operator(inputs.quotes(), inputs.markups())
        )
    assert collect_sorted_rows(result_df) == broadcast_join_rows


def test_display_board_filters_history_before_shuffle(inputs, plan_of):
    plan = plan_of(display.display_board(inputs.quotes(), inputs.markups()))
    plan_above_scan, _ = plan.split("quote_history.parquet")
    assert re.search(
        r"Filter .*xxhash64\(code", plan_above_scan.rpartition("Exchange")[2]
    )


def test_arrivals_are_not_joined_on_instrument_code_alone(inputs, plan_of):
    scores_df = score_arrivals(
        inputs.table("quote_arrivals"), fit_price_profiles(inputs.quotes())
    )
    (join_keys,) = re.findall(r"Join \[(.*?)\]", plan_of(scores_df))
    assert re.findall(r"(\w+)#", join_keys) == ["code", "quote_date", "salt"]

    latest_df = get_latest_quotes(inputs.quotes())
    successive_df = get_successive_quotes(latest_df, first_arrivals(inputs.arrivals()))
    _, plan_below_join = plan_of(successive_df).split("SortMergeJoin")
    assert "block#" in re.search(r"Aggregate\(keys?=\[(.*?)\]", plan_below_join)[1]
