from itertools import combinations, pairwise
from random import Random

from rateboard.operators import currencies
from rateboard.operators.graphs import connected_components, find_triangles
from tests.support.rows import (
    assert_rows_equal,
    at,
    create_quotes_df,
    collect_sorted_rows,
    table,
)


def test_long_chain_is_one_connected_component(spark):
    chain = Random(2).sample(range(100, 400), 300)
    edges_df = table(
        spark, [*pairwise(chain), (7, 7), (9, 8), (8, 9)], "node int, other int"
    )
    expected = [(7, 7), (8, 8), (9, 8), *((node, 100) for node in range(100, 400))]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_each_triangle_is_found_once(spark):
    rng = Random(4)
    edges = {
        pair for pair in combinations(range(25), 2) if 12 in pair or rng.random() < 0.2
    }
    triangles = collect_sorted_rows(
        find_triangles(table(spark, sorted(edges), "node int, other int"))
    )
    triangle_nodes = sorted(
        tuple(sorted(set().union(*triangle_edges))) for (triangle_edges,) in triangles
    )
    assert triangle_nodes == [
        c for c in combinations(range(25), 3) if edges >= set(combinations(c, 2))
    ]


def test_arbitrage_excludes_gain_equal_to_threshold(spark):
    legs = [("USDIRR", "sell", 10), ("EURUSD", "sell", 1), ("GBPUSD", "sell", 1)]
    closing_legs = [("EURIRR", "buy", 10.01), ("GBPIRR", "buy", 10.010001)]
    quotes_df = create_quotes_df(
        spark, [(code, side, at(), price) for code, side, price in legs + closing_legs]
    )
    assert_rows_equal(
        collect_sorted_rows(currencies.find_arbitrage_cycles(quotes_df)),
        [("GBP", "IRR", "USD", 1.0010001)],
    )


def test_implied_prices_use_shortest_path_with_alphabetical_tiebreak(spark):
    sell_prices = {
        "USDIRR": 7,
        "IRRUSD": 0.02,
        "EURIRR": 60,
        "GBPUSD": 2,
        "EURGBP": 0.5,
        "XAUXAG": 80,
    }
    quotes_df = create_quotes_df(
        spark, [(code, "sell", at(), price) for code, price in sell_prices.items()]
    )
    assert_rows_equal(
        collect_sorted_rows(currencies.compute_implied_prices(quotes_df)),
        [
            ("EUR", 1, "IRR", 60),
            ("GBP", 2, "EUR", 120),
            ("IRR", 0, None, 1),
            ("USD", 1, "IRR", 50),
        ],
    )


def test_local_prices_are_valid_for_exactly_one_day(spark):
    local_quotes = [("EURIRR", "sell", at(), 60), ("USDIRR", "sell", at(), 50)]
    cross_quotes = [
        ("EURUSD", "sell", at(seconds=second), 1.2)
        for second in (-1, 0, 86_400, 86_401)
    ]
    result_df = currencies.check_cross_rates(
        create_quotes_df(spark, local_quotes + cross_quotes)
    )
    assert_rows_equal(
        collect_sorted_rows(result_df, "event_time", "ratio"),
        [(at(), 1), (at(days=1), 1)],
    )
