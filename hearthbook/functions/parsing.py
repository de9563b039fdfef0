"""Strict parsers for amounts, dates and booleans in manual entries and bank exports.

Spark's casts are too lenient (they accept ``yes`` as true and ``2024`` as a date), so each parser
validates the format first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.tables import MONEY_TYPE

# Day zero for spreadsheet serial dates.
SHEET_EPOCH = date(1899, 12, 30)

_YEAR = r"(?!0000)\d{4}"
_PLAIN_DECIMAL = r"\A-?\d{1,15}(\.\d+)?\z"
_DAY_SERIAL = r"\A\d{1,6}\z"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_MONTH_FIRST_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_ISO_INSTANT = rf"\A({_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def plain_decimal(text: Column) -> Column:
    """Parse an amount in ``[-]digits[.digits]`` format, rounding to cents half away from zero."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY_TYPE))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.regexp_extract(text, _ISO_DATE, 0).try_cast("DATE")


def calendar_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd or MM/dd/yyyy format."""
    return parse_iso_date(F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"))


def serial_date(text: Column) -> Column:
    """Parse a spreadsheet serial date of one to six digits; 45292 is 2024-01-01."""
    return F.when(
        text.rlike(_DAY_SERIAL), F.date_add(F.lit(SHEET_EPOCH), text.try_cast("INT"))
    )


def sheet_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings ``True`` and ``False``."""
    return F.when(text.isin("True", "False"), text == "True")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset, dropping fractional seconds."""
    whole_seconds = F.regexp_replace(text, _ISO_INSTANT, "$1$2")
    return F.when(text.rlike(_ISO_INSTANT), whole_seconds.try_cast("TIMESTAMP_LTZ"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("INT"))
