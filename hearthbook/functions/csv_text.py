"""Parse CSV text stored in a column.

Spark's CSV reader expects one schema for all files and does not expose a record's field count.
Incoming files each have their own header and need per-record validation, so they are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\uFEFF"


def split_csv_records(text: Column | str) -> Column:
    """Split file contents into raw records, skipping empty lines and a leading byte order mark."""
    return F.regexp_extract_all(
        F.regexp_replace(text, _BYTE_ORDER_MARK, ""), F.lit(_RECORD), 0
    )


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    unquoted = F.transform(_split_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def nullable_csv_fields(record: Column) -> Column:
    """Split a record like :func:`csv_fields`, but parse empty fields as null unless quoted."""
    return F.transform(
        _split_raw_fields(record), lambda field: F.when(field != "", _unquote(field))
    )


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    field_pattern = rf'(?:{_QUOTED}|(?!"))[^,]*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:{field_pattern},)*+"(?:[^"]++|"")*+\z'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field contains its closing quote."""
    return line.rlike(r'\A(?:[^"]++|"")*+"')


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def find_column_index(header: Column | str, column_name: Column | str) -> Column:
    """Return the first index of ``column_name`` in the header, or -1 (where ``get`` gives null)."""
    return F.array_position(header, column_name).cast("INT") - 1
