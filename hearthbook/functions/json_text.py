"""Parse JSON text once into a variant, which preserves exact numbers and needs no fixed schema."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIRECTLY_READ_TYPES = ("STRING", "ARRAY", "MAP", "STRUCT", "VARIANT")
_STRING_ENCODED_TYPES = ("DATE", "TIME", "INTERVAL", "BINARY", "CHAR", "VARCHAR")

# The sentinel is random so that input text cannot forge it and close the wrapper array early.
_END_SENTINEL = secrets.token_hex(16)


def with_json_document(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a parsed JSON column. In a prepared session, duplicate keys keep their last value."""
    return df.withColumn(output_col, parse_json_document(input_col))


def parse_json_document(text: Column | str) -> Column:
    """Parse text for :func:`document_field`, which returns null unless it is a single JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is parsed as
    the first element of an array and is valid only if the second element is the sentinel.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def document_field(
    document: Column | str, path: str, data_type: str = "STRING"
) -> Column:
    """Apply :func:`json_field` to a :func:`parse_json_document` result without copying it."""
    is_valid = json_field(document, "$[1]") == _END_SENTINEL
    return F.when(
        is_valid, json_field(document, f"$[0]{path.removeprefix('$')}", data_type)
    )


def is_json_object(document: Column | str) -> Column:
    """Check whether a parsed document is a valid JSON object."""
    return document_field(document, "$", "STRUCT<any_field: VARIANT>").isNotNull()


def json_field(variant: Column | str, path: str, data_type: str = "STRING") -> Column:
    """Extract the value at a path like ``$.location.city``; null if missing or the wrong type."""
    if data_type.upper().startswith(_DIRECTLY_READ_TYPES):
        return F.try_variant_get(variant, path, data_type)
    # Cast via string to avoid coercing true to 1 or truncating 7.5 to 7.
    converted = F.try_variant_get(variant, path, "STRING").try_cast(data_type)
    if data_type.upper().startswith(_STRING_ENCODED_TYPES):
        return converted
    actual_type = F.schema_of_variant(F.try_variant_get(variant, path, "VARIANT"))
    is_compatible = (
        actual_type == "BOOLEAN"
        if data_type.upper() == "BOOLEAN"
        else actual_type != "STRING"
    )
    return F.when(is_compatible, converted)
