"""DataFrames of literals, built in the JVM so that the optimizer knows their size."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


@cache
def column_types(schema: str) -> tuple[tuple[str, str], ...]:
    """Parse a DDL schema string into (column name, data type) pairs."""
    fields = StructType.fromDDL(schema)
    return tuple((field.name, field.dataType.simpleString()) for field in fields)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types(schema)
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], columns: Iterable[str]
) -> DataFrame:
    """Build a small DataFrame from rows of literal values."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(records)).toDF(*columns)
