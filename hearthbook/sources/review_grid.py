"""Parse pulled spreadsheet rows into named columns.

A pull is one read of one tab. Title rows have fewer cells, so the header is the first full-width
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import find_column_index
from hearthbook.functions.parsing import plain_decimal, serial_date, sheet_flag
from hearthbook.functions.text import is_blank
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key

# Review tab headings, in order, mapped to their ledger columns.
REVIEW_HEADINGS = {
    "Date": "txn_date",
    "Amount": "txn_amount",
    "Description": "txn_name",
    "Account": "account_name_parent",
    "Category": "txn_cat",
    "Complete": "txn_cat_flag",
    "Key": "txn_id",
}

# Parsers for the non-string columns.
CELL_PARSERS = {
    "txn_date": serial_date,
    "txn_amount": plain_decimal,
    "txn_cat_flag": sheet_flag,
}

_HAS_ALL_CELLS = f"size(cells) = {len(REVIEW_HEADINGS)}"


def parse_grid_rows(review_rows: DataFrame) -> DataFrame:
    """Return the non-empty rows below each pull's ``header``, with raw cells as named columns.

    ``reason`` holds the reject reason and is null for valid rows. Rows delivered more than once
    are not deduplicated.
    """
    headers = (
        review_rows.filter(_HAS_ALL_CELLS)
        .groupBy("pull_id")
        .agg(
            F.expr("min(row_no) AS header_no"),
            F.expr("min_by(cells, row_no) AS header"),
        )
    )
    cell_columns = {
        column: F.get("cells", find_column_index("header", heading))
        for heading, column in REVIEW_HEADINGS.items()
    }
    reason = F.when(~F.expr(_HAS_ALL_CELLS), "cell_count").when(
        is_blank("txn_id"), "blank_key"
    )
    return (
        lookup_join(review_rows.filter("size(cells) > 0"), headers, "pull_id")
        .filter("row_no > header_no")
        .withColumns(cell_columns)
        .withColumn("reason", reason)
        .drop("header_no")
    )


def get_latest_rows(grid: DataFrame) -> DataFrame:
    """Return the latest valid row per key across all pulls, with raw cell values."""
    valid_df = grid.filter("reason IS NULL").select(
        "pull_id", "row_no", *REVIEW_HEADINGS.values()
    )
    return first_per_key(valid_df, ["txn_id"], [F.desc("pull_id"), F.desc("row_no")])


def parse_cells(df: DataFrame) -> DataFrame:
    """Parse the date, amount and flag. An unparseable cell becomes null, meaning no correction."""
    return df.withColumns(
        {name: parse(F.col(name)) for name, parse in CELL_PARSERS.items()}
    )


def get_rejected_rows(grid: DataFrame) -> DataFrame:
    """Return the rows rejected by the import, with the reason."""
    return grid.filter("reason IS NOT NULL").select(
        "pull_id", "row_no", "tab_name", "reason", "cells"
    )
