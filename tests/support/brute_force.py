"""Python reference implementations of queries SQL cannot express, and checks for estimates.

`EXPECTED_ROWS` maps a query name to a function that computes its expected rows from the tables.
`CHECKS` maps a query name to a function that validates its output against the tables.
"""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from duckdb import DuckDBPyConnection

from rateboard.plans.sql import get_equivalent_sql
from tests.support.rows import assert_rows_equal, format_feed_time, collect_sorted_rows


def fetch(tables: DuckDBPyConnection, sql_name: str, columns: str) -> list[tuple]:
    """Select columns from a named SQL fragment and return the sorted rows."""
    return collect_sorted_rows(
        tables.sql(f"SELECT {columns} FROM ({get_equivalent_sql(sql_name)})")
    )


def group_by_key(rows: list[tuple], key_size: int = 1) -> dict[tuple, list]:
    """Group rows by the first `key_size` columns, collecting the rest as tuples or lone scalars."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_size]].append(
            row[key_size:] if len(row) > key_size + 1 else row[-1]
        )
    return groups


def smoothed_prices(tables: DuckDBPyConnection) -> list[tuple]:
    ema_by_code, rows = {}, []
    for code, time, price in fetch(tables, "priced_sells", "code, event_time, price"):
        ema_by_code[code] = 0.1 * float(price) + 0.9 * ema_by_code.get(
            code, float(price)
        )
        rows.append((code, time, price, ema_by_code[code]))
    return rows


def schedule_replay(tables: DuckDBPyConnection) -> list[tuple]:
    key_columns = "code, side, event_time"
    stored = {
        row[:3]: row[3] for row in fetch(tables, "quotes", f"{key_columns}, price")
    }
    arrivals = fetch(
        tables, "arrivals", f"received_at, arrival_id, {key_columns}, price"
    )
    replay_date = arrivals[0][0].date() if arrivals else None
    for received_at, _, code, side, time, price in arrivals:
        while replay_date < received_at.date():
            replay_date += timedelta(days=1)
            if replay_date.day % 3 == 1:
                newest_first = sorted(
                    stored, key=lambda k: (datetime.max - k[2], k[0], k[1])
                )
                stored = {key: stored[key] for key in newest_first[: len(stored) // 10]}
        stored.setdefault((code, side, time), price)
    return [(*key, price) for key, price in stored.items()]


def replay_promotion_flags(
    tables: DuckDBPyConnection,
) -> tuple[list[tuple], dict[str, bool | None]]:
    """Replay promotion requests and return the log and each promotion's final enabled flag."""
    flags = dict(
        collect_sorted_rows(tables.sql("SELECT last_update, enabled FROM promotions"))
    )
    posts = dict(fetch(tables, "accepted_posts", "request_id, last_update"))
    requests = collect_sorted_rows(
        tables.sql("SELECT DISTINCT request_id, kind FROM promo_requests")
    )
    log = []
    for request_id, kind in requests:
        outcome = "refused"
        if request_id in posts:
            outcome, flags[posts[request_id]] = "posted", True
        elif kind == "toggle":
            outcome = "toggled"
            flags = dict.fromkeys(flags, not any(flags.values()))
        log.append((request_id, outcome, len(flags), list(flags.values()).count(True)))
    return log, flags


def parse_decimal(text: str | None) -> Decimal | None:
    """Parse a price or markup in pure Python, returning None if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *"
    if text is None or not re.fullmatch(pattern, text) or abs(Decimal(text)) > 10**14:
        return None
    number = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return number if abs(number) < 10**14 else None


def _get_rejection_reason(body: str | None) -> str | None:
    try:
        items = json.loads(body or "", parse_float=Decimal)
    except ValueError:
        items = None
    if not isinstance(items, list) or not all(
        isinstance(item, dict | None) for item in items
    ):
        return "the body is not a JSON list of objects"
    items = [item or {} for item in items]
    for name in ("code", "type"):
        if not all(isinstance(item.get(name), str) for item in items):
            return f"an item's {name} is not a string"
    if any(parse_decimal(str(item.get("value"))) is None for item in items):
        return "an item's value is not a number"
    return None


def markup_request_rejects(tables: DuckDBPyConnection) -> list[tuple]:
    requests = collect_sorted_rows(tables.sql("SELECT DISTINCT * FROM markup_requests"))
    return [
        (*request, reason)
        for request in requests
        if (reason := _get_rejection_reason(request[2]))
    ]


def raw_store_publish(tables: DuckDBPyConnection) -> list[tuple]:
    """Load polls preserving their raw numeric text, which a database's JSON reader normalizes."""
    stored = fetch(tables, "quotes", "code, side, event_time, price_text")
    raw_prices = {row[:3]: row[3] for row in stored}
    codes = {
        code
        for (code,) in collect_sorted_rows(tables.sql("SELECT code FROM quote_history"))
    }
    payloads = dict(fetch(tables, "polls", "poll_id, payload"))
    entries = fetch(tables, "entries", "poll_id, entry_no, code, event_time")
    for poll_id, entry_no, code, time in entries:
        codes.add(code)
        if code is not None and time is not None:
            data = json.loads(payloads[poll_id], parse_int=str, parse_float=str)["data"]
            entry = list(data.values())[entry_no - 1]
            raw_prices.setdefault((code, "buy", time), entry.get("alis"))
            raw_prices.setdefault((code, "sell", time), entry.get("satis"))
    for code, side, time in raw_prices:
        if code == "USDIRRt" and side in ("buy", "sell"):
            raw_prices[code, side, time] = raw_prices.get(
                ("USDIRR", side, time), raw_prices[code, side, time]
            )
    for code, side, time in raw_prices:
        if side == "buy":
            raw_prices[code, side, time] = raw_prices.get(
                (code, "sell", time), raw_prices[code, side, time]
            )
    latest_keys = sorted(raw_prices, key=lambda key: (datetime.max - key[2], key[:2]))[
        :100
    ]
    recent_rows = [
        (*key[:2], format_feed_time(key[2]), raw_prices[key], rank)
        for rank, key in enumerate(latest_keys, 1)
    ]
    instrument_rows = [
        ("instruments", code, None, None, None, None) for code in codes - {None}
    ]
    return instrument_rows + [("recent", *row) for row in recent_rows]


def currency_groups(tables: DuckDBPyConnection) -> list[tuple]:
    components: dict[str, set[str]] = {}
    for pair in fetch(tables, "pair_quotes", "DISTINCT base, counter"):
        smaller, larger = sorted(
            (components.setdefault(currency, {currency}) for currency in pair), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return [
        (currency, min(members), len(members), "IRR" in members)
        for currency, members in components.items()
    ]


def implied_local_prices(tables: DuckDBPyConnection) -> list[tuple]:
    quotes = fetch(
        tables, "pair_quotes", "code, event_time, side, base, counter, price"
    )
    latest_sells = {row[0]: row[3:] for row in quotes if row[2] == "sell"}
    rates = defaultdict(dict)
    for base, counter, price in latest_sells.values():
        rates[counter].setdefault(base, float(price))
        rates[base].setdefault(counter, 1 / float(price))
    paths, frontier = {"IRR": (0, None, 1.0)}, ["IRR"]
    while frontier:
        visited = set(paths)
        for via in sorted(frontier):
            hops, _, price = paths[via]
            for currency, rate in rates[via].items():
                paths.setdefault(currency, (hops + 1, via, rate * price))
        frontier = set(paths) - visited
    return [(currency, *path) for currency, path in paths.items()]


def assert_near_quantiles(
    estimates: list, values: list, quantiles: list, rank_tolerance: float
) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + rank_tolerance) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - rank_tolerance) * len(values) - 1
        )


def check_retention_cutoffs(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    times = [time for (time,) in fetch(tables, "quotes", "event_time")]
    percents = [1, 5, 10, 25, 50] if times else []
    assert [row[:2] for row in rows] == [(percent, len(times)) for percent in percents]
    oldest_first = rows[::-1]
    quantiles = [1 - percent / 100 for percent, _, _ in oldest_first]
    assert_near_quantiles(
        [cutoff for _, _, cutoff in oldest_first], times, quantiles, 0.001
    )


def check_price_quantiles(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    columns = "code, date_trunc('month', quote_date)::DATE, price"
    monthly_prices = group_by_key(fetch(tables, "priced_sells", columns), 2)
    assert [row[:3] for row in rows] == [
        (*key, len(prices)) for key, prices in monthly_prices.items()
    ]
    for code, month, _, *estimates in rows:
        assert_near_quantiles(
            estimates, monthly_prices[code, month], [0.05, 0.5, 0.95], 0.01
        )


def check_feed_delays(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    delay_sql = "floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT"
    columns = f"received_at::DATE, {get_equivalent_sql('category')}, {delay_sql}"
    daily_delays = group_by_key(fetch(tables, "first_arrivals", columns), 2)
    assert [row[:4] for row in rows] == [
        (*key, len(delays), max(delays)) for key, delays in daily_delays.items()
    ]
    for day, category, _, _, *estimates in rows:
        assert_near_quantiles(
            estimates, daily_delays[day, category], [0.5, 0.9, 0.99], 0.005
        )


def check_active_instruments(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    codes_by_day = group_by_key(fetch(tables, "quotes", "quote_date, code"))
    assert [row[:2] for row in rows] == [
        (day, len(codes)) for (day,), codes in codes_by_day.items()
    ]
    for day, _, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 30), strict=True):
            window_codes = (
                codes_by_day.get((day - timedelta(days=lag),), [])
                for lag in range(window_days)
            )
            exact_count = len(set().union(*window_codes))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def returns_by_code(tables: DuckDBPyConnection) -> dict[str, dict[date, float]]:
    returns = group_by_key(fetch(tables, "returns", "code, quote_date, day_return"))
    return {code: dict(series) for (code,), series in returns.items()}


def assert_near_neighbours(
    rows: list[tuple], returns: dict[str, dict[date, float]]
) -> None:
    vectors = {
        code: series
        for code, series in returns.items()
        if len(series) >= 20 and any(series.values())
    }
    index_by_code = {code: index for index, code in enumerate(sorted(vectors))}
    k = max(0, min(5, len(vectors) - 1))
    assert [row[:2] for row in rows] == [
        (code, n + 1) for code in index_by_code for n in range(k)
    ]
    if not rows:
        return
    dates = sorted(set().union(*vectors.values()))
    matrix = np.array(
        [[vectors[code].get(day, 0) for day in dates] for code in index_by_code]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    num_within_tolerance = 0
    for (code,), neighbour_rows in group_by_key(rows).items():
        cosines = matrix @ matrix[index_by_code[code]]
        cosines[index_by_code[code]] = -np.inf
        _, neighbours, similarities = zip(*neighbour_rows, strict=True)
        assert len(set(neighbours)) == k
        assert list(similarities) == sorted(similarities, reverse=True)
        assert np.allclose(
            similarities,
            [cosines[index_by_code[neighbour]] for neighbour in neighbours],
            atol=1e-9,
        )
        num_within_tolerance += sum(
            np.array(similarities) >= np.sort(cosines)[-k] - 0.05
        )
    assert num_within_tolerance >= 0.9 * len(rows)


def check_similar_instruments(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    assert_near_neighbours(rows, returns_by_code(tables))


def check_clusters(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    returns = {
        code: np.array(list(series.values()))
        for code, series in returns_by_code(tables).items()
    }
    expected_features = [
        (code, values.std(ddof=1), np.mean(values == 0), np.mean(values > 0))
        for code, values in returns.items()
        if len(values) >= 20
    ]
    assert_rows_equal([row[:4] for row in rows], expected_features)
    if not rows:
        return
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) <= set(range(5))
    scaled_features = (features - features.mean(0)) / np.where(
        np.ptp(features, 0), features.std(0), np.inf
    )
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in unique_labels]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(rows)), cluster_indices]
    assert assigned_distances.sum() <= 0.5 * (scaled_features**2).sum()
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.95


def check_forecasts(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    samples = [
        (code, day, day_return, series[day - timedelta(days=1)])
        for code, series in returns_by_code(tables).items()
        for day, day_return in series.items()
        if day - timedelta(days=1) in series
    ]
    train_set = [sample[2:] for sample in samples if sample[1].year < 2024]
    test_set = [sample for sample in samples if sample[1].year >= 2024]
    assert_rows_equal([row[:3] for row in rows], [sample[:3] for sample in test_set])
    sum_squares = sum(prev_return**2 for _, prev_return in train_set)
    slope = (
        sum(day_return * prev_return for day_return, prev_return in train_set)
        / sum_squares
        if sum_squares
        else 0
    )
    baseline_error = sum(
        (day_return - slope * prev_return) ** 2
        for _, _, day_return, prev_return in test_set
    )
    assert all(math.isfinite(row[3]) for row in rows)
    assert (
        sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
        <= 1.05 * baseline_error
    )


def check_scores(rows: list[tuple], tables: DuckDBPyConnection) -> None:
    arrival_ids = collect_sorted_rows(
        tables.sql("SELECT DISTINCT arrival_id FROM quote_arrivals")
    )
    assert [row[:1] for row in rows] == arrival_ids
    prices = dict(fetch(tables, "arrivals", "arrival_id, price"))
    for arrival_id, *_, score, is_suspect, reason in rows:
        assert 0 <= score <= 1 and is_suspect == (score > 0.5) and reason
        assert score == 1 or prices[arrival_id] > 0


CHECKS = {
    "approx_retention_cutoff": check_retention_cutoffs,
    "approx_price_quantiles": check_price_quantiles,
    "approx_feed_delay": check_feed_delays,
    "approx_active_instruments": check_active_instruments,
    "similar_instruments": check_similar_instruments,
    "instrument_clusters": check_clusters,
    "next_return_forecast": check_forecasts,
    "bad_quote_scores": check_scores,
}
