"""Timestamp and date expressions. All use UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    octet_length,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    trim,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Layout of the feed's DD-MM-YYYY HH:MM:SS format: the (start, length) of each field, ordered from
# year to second, and the positions of the separators.
FEED_TIME_LENGTH = 19
FEED_TIME_FIELDS = ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2))
FEED_TIME_SEPARATORS = {3: b"-", 6: b"-", 11: b" ", 14: b":", 17: b":"}
FIRST_YEAR = 1900
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"

# The format of promotion keys, YYYY-MM-DD HH:MM:SS[.ffffff]+00.
CLOCK_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\+00\z"
)


def extract_feed_time_digits(text: Column) -> Column:
    """Convert a feed timestamp string to the integer YYYYMMDDHHMMSS; null if the format differs.

    Timestamps are parsed on every scan of raw quotes. Combined with `timestamp_from_digits`, this
    is about twice as fast as a date formatter or a regular expression.
    """
    separators = _extract_bytes(
        text, [(position, 1) for position in FEED_TIME_SEPARATORS]
    )
    matches_format = (octet_length(text) == FEED_TIME_LENGTH) & (
        separators == lit(b"".join(FEED_TIME_SEPARATORS.values()))
    )
    return when(
        matches_format,
        _extract_bytes(text, FEED_TIME_FIELDS).cast("string").try_cast("long"),
    )


def timestamp_from_digits(digits: Column) -> Column:
    """Convert a YYYYMMDDHHMMSS integer to a timestamp; null if invalid or before 1900.

    A sign or space in place of a digit makes the number too short to pass the year check. `digits`
    is referenced many times, so pass an existing column rather than a computed expression.
    """
    year, *rest = (call_function("div", digits, lit(100**n)) for n in range(5, -1, -1))
    month, day, hour, minute, second = (field % 100 for field in rest)
    month_start = add_months(
        lit(date(1970, 1, 1)), ((year - 1970) * 12 + month - 1).cast("int")
    )
    is_valid_day = (day >= 1) & (
        (day <= 28) | (day <= dayofmonth(last_day(month_start)))
    )
    is_valid_date = (year >= FIRST_YEAR) & month.between(1, 12) & is_valid_day
    is_valid_time = (hour < 24) & (minute < 60) & (second < 60)
    seconds = (
        day_start_seconds(month_start)
        + (day - 1) * DAY
        + hour * HOUR
        + minute * MINUTE
        + second
    )
    return when(is_valid_date & is_valid_time, timestamp_seconds(seconds))


def normalize_feed_time(text: Column) -> Column:
    """Normalize D-M-YYYY, D.M.YYYY and YYYY-M-D dates to the feed format without validating them.

    Surrounding spaces are trimmed, and Persian digits are converted to ASCII.
    """
    text = translate(trim(text), PERSIAN_DIGITS, "0123456789")
    text = regexp_replace(text, r"\A(\d{4})-(\d\d?)-(\d\d?) ", "$3-$2-$1 ")
    text = regexp_replace(text, r"\A(\d\d?)\.(\d\d?)\.", "$1-$2-")
    return regexp_replace(text, r"(?<!\d)\d-", "0$0")


def format_feed_time(time: Column) -> Column:
    """Format a timestamp in the feed format. Valid feed timestamps round-trip exactly."""
    return _extract_bytes(
        _format_iso_timestamp(time), [(9, 2), (5, 4), (1, 4), (11, 9)]
    ).cast("string")


def _extract_bytes(text: Column, spans: Iterable[tuple[int, int]]) -> Column:
    raw_bytes = text.cast("binary")
    return concat(*(substring(raw_bytes, start, length) for start, length in spans))


def parse_clock_time(text: Column) -> Column:
    """Parse a promotion key as a timestamp; null if invalid or not in the exact format."""
    return when(text.rlike(CLOCK_TIME_PATTERN), text.try_cast("timestamp"))


def format_clock_time(time: Column) -> Column:
    """Format a timestamp as a promotion key, omitting trailing zeros in fractional seconds."""
    return concat(_format_iso_timestamp(time), lit("+00"))


def _format_iso_timestamp(time: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def hour_start(time: Column) -> Column:
    """Truncate `time` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR) * HOUR)


def utc_date(time: Column) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def day_start_seconds(day: Column) -> Column:
    """Return the start of `day` in seconds since the Unix epoch."""
    return unix_date(day).cast("long") * DAY


def timestamp_literal(time: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(time if time.tzinfo else time.replace(tzinfo=UTC))
