"""Helpers for adding expensive columns and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, even if a later filter references it.

    Predicate pushdown inlines an ordinary column's expression into every pushed filter. A generator
    prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expression)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
