"""Readers and explicit schemas for the inputs: three raw tables and four event logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rateboard.operators.markups import parse_markups
from rateboard.operators.quotes import (
    SERIES,
    latest_n_per_group,
    filter_valid_times,
    parse_arrivals,
    parse_quotes,
    with_typed_values,
)

# The first column of each log defines arrival order. Logs may contain duplicate deliveries.
SCHEMAS = {
    "quote_history": "code string, side string, last_update string, price string",
    "markups": "code string, side string, markup string",
    "promotions": "last_update string, textvalue string, enabled boolean",
    "feed_polls": "poll_id bigint, fetched_at timestamp, payload string",
    "quote_arrivals": (
        "arrival_id bigint, received_at timestamp, code string, side string, "
        "last_update string, price string"
    ),
    "markup_requests": "request_id bigint, received_at timestamp, body string",
    "promo_requests": "request_id bigint, received_at timestamp, kind string, body string",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables, each stored in `folder` as a `<name>.parquet` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def history(self) -> DataFrame:
        """Read the raw quote history, with all columns as strings."""
        return self.table("quote_history")

    def quotes(self) -> DataFrame:
        """Read the history rows with a valid timestamp, parsing timestamps and prices."""
        return parse_quotes(self.history())

    def newest_quotes(self) -> DataFrame:
        """Read the latest two quotes per series, parsing prices for those rows only."""
        return with_typed_values(
            latest_n_per_group(filter_valid_times(self.history()), SERIES, 2)
        )

    def arrivals(self) -> DataFrame:
        """Read the incoming quotes with a complete key, parsing timestamps and prices."""
        return parse_arrivals(self.table("quote_arrivals"))

    def markups(self) -> DataFrame:
        """Read the markups, parsing their values as numbers."""
        return parse_markups(self.table("markups"))
