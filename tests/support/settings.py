"""Temporary overrides of the Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A time zone with daylight saving time, where midnight UTC falls on the previous local evening.
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
