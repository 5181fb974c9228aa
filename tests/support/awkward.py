"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the corrupted text. Codes and timestamps have low cardinality to
force key collisions, timestamp ties and values exactly on boundaries such as 24 hours. Log IDs
are not ordered by timestamp.
"""

import json
import math
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rateboard.sources.inputs import SCHEMAS
from tests.support.rows import create_arrow_table, at, format_feed_time, payload

HOT_CODES = ["USDIRR", "USDIRR", "USDIRRt", "TRYIRR", "EURIRR", "USDTRY", "EURUSD"]
EDGE_CASE_CODES = [
    "",
    "IRR",
    "USDIRR ",
    "usdirr",
    "ÇÖIRR",
    "18AYAR",
    "IRR_18AYAR",
    "￦",
    "\U0001f4b0",
]
PAIR_CODES = [
    "TRYEUR",
    "USDEUR",
    "USDUSD",
    "IRRUSD",
    "LONELYXAG",
    "XAGXPT",
    "SELFSELF",
    "ZZZZZZ",
]
CURRENCY_CHAIN = ["USD", "QQH", "QQA", "QQG", "QQB", "QQF"]
CODES = HOT_CODES * 3 + EDGE_CASE_CODES + PAIR_CODES
DAILY_MOVES = {"USDIRR": 0.02, "USDIRRt": 0.03, "FROZEN": 0, "WILD": 0.3, "A": 0.01}
SIDES = ["buy", "sell"] * 6 + ["Buy", "mid", "", "code"]

INVALID_TIMES = [
    "",
    "30-02-2024 10:00:00",
    "29-02-2023 10:00:00",
    "01-02-2024 24:00:00",
    "01-02-2024 10:00:60",
    "31-12-1899 23:59:59",
    "1-02-2024 10:00:00",
    "01-02-2024 10:00:00\n",
    "2024-02-01 10:00:00",
]
TYPICAL_PRICES = [
    "100",
    "100.0",
    "102",
    "100.5",
    "98",
    " 99.96 ",
    "1e2",
    "2057",
    "2052.9",
    "205",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "NaN",
    "1,5",
    "۱۲",
    "0",
    "-3",
    "-15",
    "0.0000005",
    "4e-7",
    "1e14",
    "5\n",
]
EXTREME_PRICES = ["99999999999999.999999", "12345678901234.567891", "0.000001"]
PRICES = TYPICAL_PRICES * 4 + EDGE_CASE_PRICES + EXTREME_PRICES

# Suffixes that would break out of a JSON array or object that a parser wraps around the document.
INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"ended":true} junk',
    ',"x":1',
    ',"ended":true} junk',
]

INVALID_PAYLOADS = [
    *(payload(("CRAFTED", 1, 2, at())) + suffix for suffix in INJECTION_SUFFIXES),
    None,
    "",
    "<html>\nclosed\n</html>",
    "null",
    '{"meta": {"time": 1}, "data": {"a": {"code": "USD',
    '{"meta": {"time": null}, "data": {}}',
    '{"data": {}}',
    '{"meta": {"time": 1}}',
    '{"meta": {"time": 1}, "data": []}',
    '{"meta": {"time": 1}, "data": {"a": 5, "b": {"code": "X"}}}',
    '{"meta": {"time": 1}, "data": {"a": {"code": "X"}}} and more',
    '[{"meta": {"time": 1}, "data": {}}]',
    "{'meta': {'time': 1}, 'data': {}}",
]
EDGE_CASE_PAYLOADS = [
    payload(("ESCAPED", 1, 12345678.5, at(days=30))).replace("satis", "sat\\u0069s"),
    '{"meta": {"time": ""}, "data": {}}',
    '{\n"meta": {"time": 1},\r\n"data": {"z": {}, "a": {"code": 7, "tarih": 5, "\\u00e7": []}}}',
    '{"meta": {"time": 1}, "data": {"a": {"code": "X", "look": {"code": "Y"}, "on": false}}}',
]
INVALID_ITEMS = [
    None,
    5,
    {},
    {"code": 1, "type": "buy", "value": 1},
    {"code": "A", "type": "buy"},
]
INVALID_LISTS = [None, "", "[", "[] []", '{"code": "A", "type": "buy", "value": 1}']
INVALID_LISTS += [
    '[{"code": "A", "type": "buy", "value": 1}]' + suffix
    for suffix in INJECTION_SUFFIXES
]
INVALID_POSTS = [
    None,
    "{}",
    '{"textvalue": 5}',
    '{"textvalue": null}',
    '[{"textvalue": "a"}]',
    '{"te',
]
INVALID_POSTS += ['{"textvalue": "crafted"}' + suffix for suffix in INJECTION_SUFFIXES]


def _generate_time(rng: Random) -> datetime:
    day = rng.choice([-32, -1, 0, 6, 7, 9, 21, 22, 23, 24, 29])
    return at(
        days=day, seconds=rng.choice([0, 0, 1, 600, 1201, 43200, 43201, 86000, 86399])
    )


def _generate_time_text(rng: Random) -> str:
    return (
        rng.choice(INVALID_TIMES)
        if rng.random() < 0.05
        else format_feed_time(_generate_time(rng))
    )


def _generate_received_at(rng: Random) -> datetime:
    day = rng.choice([17, 18, 22, 23, 23, 23])
    offset = rng.choice([0, 0, 0.5, 600, 600.000001, 43200, 86100])
    return at(days=day, seconds=offset)


def _generate_log(rng: Random, size: int, make_values) -> list[tuple]:
    ids = rng.sample(range(-size, 10 * size), size)
    rows = [
        (record_id, _generate_received_at(rng), *make_values()) for record_id in ids
    ]
    rows += rng.choices(rows, k=size // 10)
    rng.shuffle(rows)
    return rows


def _generate_history(rng: Random) -> list[tuple]:
    prices = {
        (rng.choice(CODES), rng.choice(SIDES), _generate_time_text(rng)): rng.choice(
            PRICES
        )
        for _ in range(1500)
    }
    for base, counter in pairwise(CURRENCY_CHAIN):
        prices[base + counter, "sell", format_feed_time(at(days=1))] = rng.choice(
            ["2", "0.25"]
        )
    for epoch_seconds in (-86401, -86400, -1, 0, 1):
        prices[
            "EPOCHIRR",
            "sell",
            format_feed_time(datetime(1970, 1, 1) + timedelta(0, epoch_seconds)),
        ] = "7"
    prices["OLDIRR", "buy", "01-01-1900 00:00:00"] = "1"
    prices["UNTIMED", "sell", "soon"] = "1"
    for code, volatility in DAILY_MOVES.items():
        daily_price = 100.0
        for day in range(-75, -2):
            daily_price *= math.exp(rng.gauss(0, volatility))
            if rng.random() < 0.9:
                prices[code, "sell", format_feed_time(at(days=day, hours=17))] = (
                    f"{daily_price:.2f}"
                )
    return [(*key, price) for key, price in prices.items()]


def _generate_markups(rng: Random) -> list[tuple]:
    values = ["200", "-5", "0.005", "3", "0", " 7", None, "", "5%", "NaN"]
    series_keys = dict.fromkeys(
        (rng.choice(CODES + ["UNQUOTED"]), side) for side in SIDES * 4
    )
    return [(code, side, rng.choice(values)) for code, side in series_keys]


def _generate_promotions(rng: Random) -> list[tuple]:
    keys = [f"{_generate_time(rng)}+00" for _ in range(12)] + [
        "2024-02-24 00:00:00+00",
        "2024-02-24 00:00:00.0+00",
        "2024-02-24 00:00:00.5+00",
        "2024-02-24 00:00:00.75+00",
        "2024-02-30 00:00:00+00",
        "2024-02-23 12:00:00+01",
        "1800-01-01 00:00:00+00",
        "tomorrow",
    ]
    texts = ["", "sale", 'a "quoted"\nline', "تخفیف 🎉"]
    flags = [True, False, None]
    return [(key, rng.choice(texts), rng.choice(flags)) for key in dict.fromkeys(keys)]


def _generate_poll(rng: Random) -> tuple:
    def generate_entry() -> tuple | None:
        code = rng.choice([*CODES, None, "NEWIRR"])
        buy, sell = rng.choices([*PRICES, 101, 100.25, 1e-3], k=2)
        time_text = _generate_time_text(rng) if rng.random() < 0.98 else None
        return None if rng.random() < 0.03 else (code, buy, sell, time_text)

    if rng.random() < 0.4:
        return (rng.choice(INVALID_PAYLOADS + EDGE_CASE_PAYLOADS),)
    return (payload(*(generate_entry() for _ in range(rng.randrange(12)))),)


def _generate_arrival(rng: Random) -> tuple:
    key = [rng.choice([*CODES, "NEWIRR"]), rng.choice(SIDES), _generate_time_text(rng)]
    return (
        *(None if rng.random() < 0.02 else part for part in key),
        rng.choice(PRICES),
    )


def _generate_markup_request(rng: Random) -> tuple:
    def generate_item() -> object:
        value = rng.choice(
            [200, 200.0, "3", -5, 0, 0.0000005, " 7", 1e-3] * 9 + ["5%", True]
        )
        well_formed_item = {
            "code": rng.choice(CODES),
            "type": rng.choice(SIDES),
            "value": value,
        }
        return rng.choice(INVALID_ITEMS) if rng.random() < 0.04 else well_formed_item

    if rng.random() < 0.1:
        return (rng.choice(INVALID_LISTS),)
    return (json.dumps([generate_item() for _ in range(rng.randrange(7))]),)


def _generate_promo_request(rng: Random) -> tuple:
    request_type = rng.choice(
        ["post", "post", "toggle", "toggle", "toggle", "Post", None]
    )
    valid_body = json.dumps(
        {"textvalue": rng.choice(["", " new ", "🎉"]), "enabled": False}
    )
    return request_type, rng.choice(INVALID_POSTS) if rng.random() < 0.4 else valid_body


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "quote_history": _generate_history(rng),
        "markups": _generate_markups(rng),
        "promotions": _generate_promotions(rng),
        "feed_polls": _generate_log(rng, 200, lambda: _generate_poll(rng)),
        "quote_arrivals": _generate_log(rng, 2000, lambda: _generate_arrival(rng)),
        "markup_requests": _generate_log(
            rng, 150, lambda: _generate_markup_request(rng)
        ),
        "promo_requests": _generate_log(rng, 120, lambda: _generate_promo_request(rng)),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
