"""Tests that full-history queries shuffle the history once, into partitions of bounded size."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rateboard.operators import keyed, salting
from rateboard.operators.boards import change_history
from rateboard.operators.display import display_history
from rateboard.operators.quotes import parse_quotes
from tests.support.rows import collect_sorted_rows
from tests.support.traffic import (
    NUM_CODES,
    NUM_QUOTES,
    count_large_shuffles,
    generate_large_history,
)


def create_constant_markups_df(spark, num_codes):
    return spark.range(num_codes).selectExpr(
        "'C' || id AS code", "'sell' AS side", "5 AS markup"
    )


def test_markups_are_replicated_only_for_hot_keys(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(salting, "BUSY_KEYS", 10)
    quotes_df = parse_quotes(generate_large_history(spark, step=600))
    markups_df = create_constant_markups_df(spark, 3000)

    def write_display_history():
        display_history(quotes_df, markups_df).write.parquet(str(tmp_path), "append")

    assert count_large_shuffles(spark, write_display_history) == 1
    totals = (
        spark.read.parquet(str(tmp_path)).agg(count("*"), F.sum("marked_price")).first()
    )
    assert totals == (NUM_QUOTES, sum(range(5, NUM_QUOTES + 5)))


def test_markups_and_previous_prices_share_one_shuffle(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(salting, "BUSY_KEYS", 3)
    quotes_df = parse_quotes(generate_large_history(spark, step=600))
    markups_df = create_constant_markups_df(spark, NUM_CODES)

    def write_change_history():
        change_history(quotes_df, markups_df).write.parquet(str(tmp_path), "append")

    assert count_large_shuffles(spark, write_change_history) == 1
    price_pairs = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "price", "prev_price"
    )
    assert price_pairs == [
        (n, n - NUM_CODES if n >= NUM_CODES else None) for n in range(NUM_QUOTES)
    ]


def test_key_violations_scales_shuffle_partitions_with_row_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    incoming_df = spark.range(3).selectExpr("nullif(id % 2, 1) AS id")
    violations_df = keyed.key_violations(
        spark.range(100 * num_partitions - 3), incoming_df, ["id"]
    )
    violations_df.explain()
    exchange_subplan = (
        capsys.readouterr().out.partition("Range")[0].rpartition("Exchange")[2]
    )
    assert re.match(rf" hashpartitioning\(id#\w+, {num_partitions}\)", exchange_subplan)
    assert "Aggregate" not in exchange_subplan
    assert collect_sorted_rows(violations_df) == [
        (None, "not_null", 1, 0),
        (0, "primary_key", 3, 1),
    ]
