"""Strict parsing of JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse text as exactly one JSON value matching `schema`, or return null.

    `from_json` alone returns partial results and ignores content after the first value. Wrapping
    the text in an envelope exposes both as a corrupt record, an extra element or a missing end
    marker. Crafted input can close an enclosing array or object, but not both, so both are checked.
    """
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"ended":true}')),
        f"values array<{schema}>, ended boolean, corrupt string",
        STRICT_JSON,
    )

    def extract_value(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull() & parsed["ended"] & (size(parsed["values"]) == 1)
        )
        return when(is_valid, parsed["values"][0])

    object_json = concat(lit('{"value":'), text, lit(',"ended":true}'))
    has_end_marker = from_json(object_json, "ended boolean", STRICT_JSON)["ended"]
    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return when(has_end_marker, transform(array(envelope), extract_value)[0])


def quote_bare_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote numeric literals in the given fields to avoid losing precision by parsing as doubles.

    Field names must contain only letters. Each is matched literally or as a JSON Unicode escape.
    """
    field_pattern = "|".join(
        "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name)
        for name in fields
    )
    return regexp_replace(
        text, rf'("(?:{field_pattern})"\s*+:\s*+)({JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
