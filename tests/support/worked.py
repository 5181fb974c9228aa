"""Small inputs with hand-computed expected results, covering each query's edge cases.

All rows are synthetic test data.
"""

import json
import math
from datetime import date, datetime
from typing import NamedTuple

from tests.support.rows import at, format_feed_time, payload

T0, T1, T2, T3 = (at(hours=hours) for hours in range(4))
FEB_1, FEB_2, FEB_3 = (date(2024, 2, day) for day in (1, 2, 3))
AS_OF = at(days=23, hours=12)
AFTER_AS_OF = at(days=23, hours=12, seconds=1)
UNQUOTED_NUMBER_PAYLOAD = payload(
    ("USDIRR", "1,5", 7, T0), ("NEW", 1, 2, None)
).replace("7", "1.50E2")


class Case(NamedTuple):
    tables: dict[str, list[tuple]]
    expected: list[tuple]


def _to_strings(values: tuple) -> tuple:
    def format_value(value: object) -> str | None:
        return format_feed_time(value) if isinstance(value, datetime) else str(value)

    return tuple(None if value is None else format_value(value) for value in values)


def history(*rows: tuple) -> dict:
    return {"quote_history": list(map(_to_strings, rows))}


def make_sell_quotes(code: str, *quotes: tuple) -> list[tuple]:
    return [(code, "sell", *quote) for quote in quotes]


def markups(*rows: tuple) -> dict:
    return {"markups": list(map(_to_strings, rows))}


def arrivals(*rows: tuple) -> dict:
    return {"quote_arrivals": [(*row[:2], *_to_strings(row[2:])) for row in rows]}


def requests(*rows: tuple) -> dict:
    """Build requests that set code A's sell markup from (id, time, *values) rows."""

    def build_body(values: tuple) -> str:
        return json.dumps(
            [{"code": "A", "type": "sell", "value": value} for value in values]
        )

    return {"markup_requests": [(*row[:2], build_body(row[2:])) for row in rows]}


def make_hourly_quotes(code: str, *prices: object) -> list[tuple]:
    return [(code, "sell", at(hours=hour), price) for hour, price in enumerate(prices)]


def make_daily_quotes(code: str, *prices: object) -> list[tuple]:
    return [(code, "sell", at(days=day), price) for day, price in enumerate(prices)]
