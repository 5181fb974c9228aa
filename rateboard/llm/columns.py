"""Column expressions shared by the text operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# The only characters treated as word delimiters, matching `bytes.split()`.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col_name, lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8 bytes for a Python UDF, treating null as empty."""
    return make_valid_utf8(text_or_empty(col_name)).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or not unique."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so array lambdas do not recompute it."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once.

    Existing columns that match `field_names` are replaced.
    """
    other_cols = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*(f"`{name}`" for name in other_cols), inline(array(struct_col)))
