from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rateboard.functions import codes, pricing, times
from rateboard.functions.documents import parse_strict_json, quote_bare_numbers
from rateboard.functions.numbers import AMOUNT_TYPE, divide_to_hundredths, to_number
from tests.support.brute_force import parse_decimal
from tests.support.awkward import INJECTION_SUFFIXES
from tests.support.rows import format_feed_time, collect_sorted_rows, table
from tests.support.settings import NON_UTC_TIMEZONE_CONF, session_settings

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, data_type, *value_lists):
    """Apply a column function to lists of values, and return the results in input order."""
    column_names = [f"a{index}" for index in range(len(value_lists))]
    rows = [
        (index, *values) for index, values in enumerate(zip(*value_lists, strict=True))
    ]
    schema = ", ".join(["n int", *(f"{name} {data_type}" for name in column_names)])
    result_df = table(spark, rows, schema).select(
        "n", column_fn(*map(col, column_names)).alias("result")
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def to_decimals(*values):
    return [None if value is None else Decimal(str(value)) for value in values]


def assert_function_outputs(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, apply(spark, column_fn, data_type, expected), strict=True))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_strict(spark, ansi):
    expected = {
        " +1.5 ": Decimal("1.5"),
        "5.": 5,
        ".5e1": 5,
        "0e999": 0,
        "1e-999": 0,
        "-0.0000005": Decimal("-0.000001"),
        "99999999999999.9999994": Decimal("99999999999999.999999"),
    }
    invalid = [
        "",
        ".",
        "-",
        "e5",
        "NaN",
        "1,5",
        "5%",
        "۱۲",
        "\t5",
        "5\n",
        "1e0001",
        "1e14",
        "1d",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark, to_number, "string", expected | dict.fromkeys(invalid)
        )


@few_examples
@given(texts=st.lists(st.text("01599..e-+ ", max_size=9), min_size=200, max_size=200))
def test_number_parsing_matches_python(spark, texts):
    assert apply(spark, to_number, "string", texts) == [
        parse_decimal(text) for text in texts
    ]


def hundredths(dividend, divisor):
    if divisor == 0:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    magnitude = Decimal(floor(abs(quotient) * 100 + Fraction(1, 2))).scaleb(-2)
    return magnitude if quotient > 0 else -magnitude


decimal_strategy = st.integers(1 - 10**20, 10**20 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-6)
)


@few_examples
@given(
    pairs=st.lists(
        st.tuples(decimal_strategy, decimal_strategy), min_size=50, max_size=50
    )
)
def test_division_matches_fractions(spark, pairs):
    quotients = apply(
        spark, divide_to_hundredths, AMOUNT_TYPE, *zip(*pairs, strict=True)
    )
    assert quotients == [hundredths(*pair) for pair in pairs]


def test_division_is_exact_just_below_rounding_midpoint(spark):
    dividends = to_decimals("99999999999.999999", "-99999999999.999999", "1e11")
    divisors = to_decimals("2e13", "2e13", "2e13")
    assert apply(
        spark, divide_to_hundredths, AMOUNT_TYPE, dividends, divisors
    ) == to_decimals(0, 0, 0.01)


def test_change_metrics_round_down_just_below_midpoint_at_every_magnitude(spark):
    """Each previous price is 0.000001 too large for the metric to reach the 0.005 midpoint."""
    deltas = [
        Decimal(mantissa).scaleb(exponent)
        for exponent in range(-3, 10)
        for mantissa in (1, 2, 4)
    ]
    for metric_fn, factor in (
        (pricing.change_ratio, 200),
        (pricing.change_percentage, 20_000),
    ):
        prev_prices = [delta * factor + Decimal("0.000001") for delta in deltas]
        prices = [
            prev_price + delta
            for prev_price, delta in zip(prev_prices, deltas, strict=True)
        ]
        assert set(apply(spark, metric_fn, AMOUNT_TYPE, prices, prev_prices)) == {0}


def read_feed_time(text):
    return times.timestamp_from_digits(times.extract_feed_time_digits(text))


def test_feed_time_parsing_matches_python_for_single_character_mutations(spark):
    def parse_with_python(text):
        try:
            time = datetime.strptime(text, "%d-%m-%Y %H:%M:%S")
        except ValueError:
            return None
        return time if format_feed_time(time) == text and time.year >= 1900 else None

    originals = ["29-02-2024 23:59:59", "31-10-1900 20:00:00", "30-12-9999 09:09:09"]
    mutations = [
        text[:index] + replacement + text[index + 1 :]
        for text in originals
        for index in range(len(text))
        for replacement in [*"0123456789+-:. \n\0eL۱", "", "11"]
    ]
    assert apply(spark, read_feed_time, "string", mutations) == [
        parse_with_python(text) for text in mutations
    ]


def test_feed_times_are_utc_regardless_of_session_timezone(spark):
    expected = {
        "10-03-2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "29-02-2000 23:59:59": datetime(2000, 2, 29, 23, 59, 59),
        "01-01-1900 00:00:00": datetime(1900, 1, 1),
        "31-12-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        f"{day} 00:00:00"
        for day in ("29-02-1900", "00-01-2024", "01-13-2024", " 1-01-2024")
    ]
    with session_settings(spark, NON_UTC_TIMEZONE_CONF):
        assert_function_outputs(
            spark, read_feed_time, "string", expected | dict.fromkeys(invalid)
        )
        assert apply(spark, times.format_feed_time, "timestamp", expected.values()) == [
            *expected
        ]
        before_epoch = datetime(1969, 12, 31, 23, 59, 59)
        assert apply(spark, times.utc_date, "timestamp", [before_epoch]) == [
            date(1969, 12, 31)
        ]


def test_promotion_keys_drop_trailing_zeros(spark):
    keys = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00+00",
        datetime(2024, 1, 1, 0, 0, 10, 500_000): "2024-01-01 00:00:10.5+00",
        datetime(2024, 1, 1, 0, 0, 0, 10): "2024-01-01 00:00:00.00001+00",
    }
    with session_settings(spark, NON_UTC_TIMEZONE_CONF):
        assert_function_outputs(spark, times.format_clock_time, "timestamp", keys)
        assert apply(spark, times.parse_clock_time, "string", keys.values()) == [*keys]


def test_category_and_board_may_differ(spark):
    instrument_codes = ["USDIRR", "USDIRRt", "IRR", "ÇAIRR", "18AYAR", "usdirr"]
    categories = ["assets", "parity", "assets", "assets", "gold", "parity"]
    assert apply(spark, codes.category, "string", instrument_codes) == categories
    assert (
        apply(spark, codes.board_name, "string", instrument_codes)
        == ["price"] * 4 + ["parity"] * 2
    )
    assert apply(spark, codes.slug, "string", instrument_codes) == [
        "usd",
        None,
        "",
        "ça",
        None,
        None,
    ]


def test_display_rounding(spark):
    prices = to_decimals(
        2052, 2052.9, 2053, 2055, 2057, 2057.1, 2060, -3, -15, 1.08, None
    )
    expected_tens = [2050, 2050, 2050, 2060, 2060, 2060, 2060, 0, -20, 0, None]
    expected_banded = [2050, 2050, 2055, 2055, 2055, 2060, 2060, -10, -20, 0, None]
    assert apply(spark, pricing.round_to_step, AMOUNT_TYPE, prices) == expected_tens
    assert apply(spark, pricing.round_banded, AMOUNT_TYPE, prices) == expected_banded


def test_change_ratio_and_percentage(spark):
    prices = to_decimals(63000, 1.005, 0.995, 5, 5, None, -1)
    prev_prices = to_decimals(60000, 1, 1, 0, None, 5, -2)
    ratios = to_decimals(0.05, 0.01, -0.01, None, 0, None, -0.5)
    percentages = to_decimals(5, 0.5, 0.5, 0, 0, 0, -50)
    assert (
        apply(spark, pricing.change_ratio, AMOUNT_TYPE, prices, prev_prices) == ratios
    )
    assert (
        apply(spark, pricing.change_percentage, AMOUNT_TYPE, prices, prev_prices)
        == percentages
    )


def test_strict_json_requires_exactly_one_valid_value(spark):
    # Synthetic corruption simulating truncated or duplicated downloads.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]}',
        '{"a": 1',
        '{"a": 1,}',
    ]
    malformed += ['{"a": 1}' + suffix for suffix in INJECTION_SUFFIXES]
    other_invalid = [
        "",
        "null",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": "one"}',
        None,
    ]
    expected = {' {"a": 1, "b": [2]}\n': (1,), "{}": (None,)} | dict.fromkeys(
        malformed + other_invalid
    )
    assert_function_outputs(
        spark,
        lambda text: parse_strict_json(text, "struct<a: int>"),
        "string",
        expected,
    )


def test_unquoted_numbers_preserve_original_text(spark):
    def extract_field(text):
        return parse_strict_json(quote_bare_numbers(text, ["a"]), "struct<a: string>")[
            "a"
        ]

    expected = {
        '{"a" : 12345678901234.123450}': "12345678901234.123450",
        '{"a":-1E+3}': "-1E+3",
        '{"\\u0061": 12345678901234.567891}': "12345678901234.567891",
        r'{"a": "say \"a\": 5"}': 'say "a": 5',
        '{"a": 01}': None,
    }
    assert_function_outputs(spark, extract_field, "string", expected)
