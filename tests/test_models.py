"""Tests for the models, using synthetic market data with a known structure."""

from datetime import date, timedelta

import numpy as np
import pytest

from rateboard.models import forecast, similarity
from rateboard.models.clusters import cluster_instruments
from rateboard.models.screening import fit_price_profiles, score_arrivals
from rateboard.models.similarity import find_nearest_instruments
from tests.support.brute_force import assert_near_neighbours
from tests.support.rows import (
    create_arrivals_df,
    at,
    create_quotes_df,
    collect_sorted_rows,
    table,
)

FIRST_DAY = date(2023, 1, 1)


def make_daily_returns(values, start=0):
    return {
        FIRST_DAY + timedelta(days=start + n): float(value)
        for n, value in enumerate(values)
    }


def create_returns_df(spark, returns):
    rows = [
        (code, day, day_return)
        for code, series in returns.items()
        for day, day_return in series.items()
    ]
    return table(spark, rows, "code string, quote_date date, day_return double")


def test_finds_neighbours_across_blocks_despite_many_duplicate_series(spark):
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(12, 120))
    returns = {}
    for i in range(800):
        start = int(rng.integers(80))
        values = factors[i % 12, start : start + 40] + rng.normal(size=40) * 0.5
        returns[f"C{i}"] = make_daily_returns(values, start)
    returns |= {f"COPY{i}": returns["C0"] for i in range(400)}
    returns |= {
        "FROZEN": make_daily_returns([0] * 30),
        "YOUNG": make_daily_returns([1] * 19),
    }
    neighbours_df = find_nearest_instruments(
        create_returns_df(spark, returns), block_rows=32
    )
    assert_near_neighbours(collect_sorted_rows(neighbours_df), returns)


def test_single_instrument_has_no_neighbour_and_one_cluster(spark):
    returns_df = create_returns_df(spark, {"A": make_daily_returns([0.1, -0.1] * 10)})
    assert collect_sorted_rows(find_nearest_instruments(returns_df)) == []
    assert collect_sorted_rows(
        cluster_instruments(returns_df), "code", "cluster_id"
    ) == [("A", 0)]


def test_models_raise_when_quality_target_is_not_met(spark, monkeypatch):
    rng = np.random.default_rng(4)
    returns = rng.normal(size=(200, 40)) * (rng.random((200, 40)) < 0.9)
    returns_df = create_returns_df(
        spark, {f"C{n}": make_daily_returns(row) for n, row in enumerate(returns)}
    )
    monkeypatch.setattr(similarity, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="accurate"):
        find_nearest_instruments(returns_df, block_rows=6)
    with pytest.raises(RuntimeError, match="unexplained"):
        cluster_instruments(returns_df, clusters=2)


def test_clusters_separate_return_patterns(spark):
    patterns = {
        "calm": [0.001, -0.001],
        "wild": [0.2, -0.2],
        "frozen": [0, 0],
        "rising": [0.01, 0.02],
    }
    returns = {
        f"{label} {n}": make_daily_returns(values * 10)
        for label, values in patterns.items()
        for n in range(5)
    }
    clusters = collect_sorted_rows(
        cluster_instruments(create_returns_df(spark, returns)), "code", "cluster_id"
    )
    label_cluster_pairs = {(code.split()[0], cluster) for code, cluster in clusters}
    assert (
        len(label_cluster_pairs)
        == len({cluster for _, cluster in label_cluster_pairs})
        == 4
    )


def test_forecast_learns_multiple_lags_without_look_ahead_bias(spark):
    returns = np.random.default_rng(2).normal(size=(40, 200)) * 0.01
    for day in range(2, 200):
        returns[:, day] += 0.2 * returns[:, day - 1] + 0.5 * returns[:, day - 2]
    split_date = FIRST_DAY + timedelta(days=150)

    def train_and_forecast():
        returns_df = create_returns_df(
            spark, {f"C{n}": make_daily_returns(row) for n, row in enumerate(returns)}
        )
        features_df = forecast.build_lag_features(returns_df)
        model = forecast.train(features_df, before=split_date)
        return model, forecast.forecast(features_df, model, since=split_date)

    model, forecasts_df = train_and_forecast()
    assert model.weights[:2] == pytest.approx((0.2, 0.5), abs=0.05)
    ((count, error, baseline_error),) = collect_sorted_rows(
        forecast.forecast_error(forecasts_df)
    )
    assert count == 2000 and error < 0.85 * baseline_error

    returns[:, 150:] = 0.3
    _, shocked_forecasts_df = train_and_forecast()
    original_predictions, shocked_predictions = (
        [
            value
            for (value,) in collect_sorted_rows(
                df.filter(df.quote_date == split_date), "predicted_return"
            )
        ]
        for df in (forecasts_df, shocked_forecasts_df)
    )
    assert original_predictions == pytest.approx(shocked_predictions)


def test_detects_misplaced_decimal_points_on_held_out_days(spark):
    rng = np.random.default_rng(3)
    history, arrivals, corrupted_ids = [], [], set()
    for i, daily_volatility in enumerate(np.linspace(0.002, 0.05, 12)):
        random_walk = 100 * np.exp(
            np.cumsum(rng.normal(size=4 * 50) * daily_volatility / 2)
        )
        for step, price in enumerate(random_walk):
            factor = rng.choice([1, 10, 0.1], p=[0.94, 0.03, 0.03])
            quote = (f"C{i}", "sell", at(hours=6 * step), round(price * factor, 4))
            if step < 4 * 45:
                history.append(quote)
                continue
            if factor != 1:
                corrupted_ids.add(len(arrivals))
            arrivals.append((len(arrivals), at(days=60), *quote))
    profiles = fit_price_profiles(create_quotes_df(spark, history))
    scores_df = score_arrivals(create_arrivals_df(spark, arrivals), profiles)
    flagged_ids = {
        arrival_id
        for (arrival_id,) in collect_sorted_rows(
            scores_df.filter("suspect"), "arrival_id"
        )
    }
    assert corrupted_ids and corrupted_ids <= flagged_ids
    assert len(flagged_ids - corrupted_ids) <= 0.01 * len(arrivals)


def test_score_depends_on_instrument_and_quote_date(spark):
    stable_quotes = [
        ("CALM", "sell", at(days=day), 100 if day < 30 else 1000) for day in range(60)
    ]
    volatile_quotes = [
        ("WILD", "sell", at(days=day), 1000 + 200 * (day % 2)) for day in range(60)
    ]
    cases = [
        ("CALM", 60, 1400, "price too high"),
        ("WILD", 60, 1400, "ordinary"),
        ("WILD", 60, 10_000, "price too high"),
        ("CALM", 10, 100, "ordinary"),
        ("CALM", 60, 100, "price too low"),
        ("NEW", 60, 1, "no history"),
        ("CALM", 60, 0, "price not above 0"),
        ("CALM", 62, 1000, "time in the future"),
    ]
    rows = [
        (arrival_id, at(days=61), code, "buy", at(days=day), price)
        for arrival_id, (code, day, price, _) in enumerate(cases)
    ]
    profiles = fit_price_profiles(
        create_quotes_df(spark, stable_quotes + volatile_quotes)
    )
    reasons = collect_sorted_rows(
        score_arrivals(create_arrivals_df(spark, rows), profiles),
        "arrival_id",
        "reason",
    )
    assert [reason for _, reason in reasons] == [reason for *_, reason in cases]
