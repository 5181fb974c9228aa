"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateboard.operators.quotes import parse_quotes
from rateboard.sources.inputs import SCHEMAS

START = datetime(2024, 2, 1)


def at(**offset: float) -> datetime:
    """Return a naive UTC datetime at the given offset from 1 February 2024."""
    return START + timedelta(**offset)


def format_feed_time(time: datetime) -> str:
    return time.strftime("%d-%m-%Y %H:%M:%S")


def payload(*entries: tuple | None) -> str:
    """Build a JSON feed payload from (code, buy, sell, time) entries."""

    def entry_to_dict(entry: tuple) -> dict:
        code, buy, sell, time = entry
        feed_time = format_feed_time(time) if isinstance(time, datetime) else time
        return {"code": code, "alis": buy, "satis": sell, "tarih": feed_time}

    data = {
        f"n{-index}": entry and entry_to_dict(entry)
        for index, entry in enumerate(entries)
    }
    return json.dumps({"meta": {"time": 1}, "data": data})


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_history_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a history DataFrame of string columns from (code, side, time, price) rows."""
    raw_rows = [
        (code, side, format_feed_time(time), None if price is None else str(price))
        for code, side, time, price in rows
    ]
    return table(spark, raw_rows, "quote_history")


def create_quotes_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a typed quotes DataFrame from (code, side, time, price) rows."""
    return parse_quotes(create_history_df(spark, rows))


def create_arrivals_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a quote arrivals DataFrame from (id, received_at, code, side, time, price) rows."""
    raw_rows = [
        (*leading_fields, format_feed_time(time), None if price is None else str(price))
        for *leading_fields, time, price in rows
    ]
    return table(spark, raw_rows, "quote_arrivals")


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def collect_sorted_rows(
    result: DataFrame | duckdb.DuckDBPyRelation, *columns: str
) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    arrow_table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    arrow_table = arrow_table.select(columns) if columns else arrow_table
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    )
    return sorted(zip(*values, strict=True), key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int | Decimal):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal in any order, allowing rounding error for doubles only."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
