"""Normalise the banks' CSV statement layouts to a common schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.parsing import calendar_date, plain_decimal
from hearthbook.operators.keyed import first_per_key
from hearthbook.sources import drop_files
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.drop_files import Field
from hearthbook.tables import MONEY_TYPE

# Default CSV heading for each column; a layout can override these.
_DEFAULT_HEADINGS = {
    "txn_date": "Date",
    "txn_name": "Description",
    "amount": "Amount",
    "addl_desc": "Extended Details",
    "addl_cat": "Category",
    "addl_post_date": "Post Date",
}


@dataclass(frozen=True)
class Layout:
    """A CSV format: its directory under ``statements``, heading overrides and outflow sign.

    A line's amount is its ``amount`` plus its ``credit`` (a negative value), if present.
    """

    name: str
    own_headings: dict[str, str]
    money_out_sign: int = 1

    @property
    def headings(self) -> dict[str, str]:
        return {**_DEFAULT_HEADINGS, **self.own_headings}


LAYOUTS = (
    Layout("debit_credit", {"status": "Status", "amount": "Debit", "credit": "Credit"}),
    Layout(
        "bank",
        {
            "addl_desc": "Description",
            "txn_name": "Original Description",
            "status": "Status",
        },
        money_out_sign=-1,
    ),
    Layout("card_detailed", {}),
    Layout("card_plain", {}),
    Layout(
        "card_posted",
        {"txn_date": "Transaction Date", "memo": "Memo"},
        money_out_sign=-1,
    ),
)

_STATEMENT_FILES = "statements/{layout}/{account_name_parent}/*.csv"
_AMOUNTS = ("amount", "credit")
_PARSERS = {"txn_date": calendar_date, "amount": plain_decimal, "credit": plain_decimal}


def statement_records(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse and validate the statement files in ``layouts``, with every layout's columns."""

    def layout_case_sql(values: dict[str, str | int | None]) -> str:
        cases = " ".join(
            f"WHEN {name!r} THEN {value!r}" for name, value in values.items() if value
        )
        return f"CASE layout {cases} END"

    columns = dict.fromkeys(column for layout in layouts for column in layout.headings)
    fields = {
        column: Field(
            F.expr(
                layout_case_sql(
                    {layout.name: layout.headings.get(column) for layout in layouts}
                )
            ),
            _PARSERS.get(column),
            required=column == "txn_date",
        )
        for column in columns
    }
    amount_sql = " + ".join(
        f"coalesce({column}, 0)" for column in _AMOUNTS if column in columns
    )
    sign_sql = layout_case_sql(
        {layout.name: layout.money_out_sign for layout in layouts}
    )
    statement_files = drop_files.filter_files_by_path(files, _STATEMENT_FILES).filter(
        F.col("layout").isin(*(layout.name for layout in layouts))
    )
    return (
        drop_files.read_records(statement_files, fields)
        .withColumn(
            "txn_amount", F.expr(f"CAST(({amount_sql}) * {sign_sql} AS {MONEY_TYPE})")
        )
        .drop(*_AMOUNTS, "layout", "landed_at", "header", "fields")
    )


def build_statement_lines(records: DataFrame) -> DataFrame:
    """Assign each valid record a ``txn_id`` and deduplicate on it, preferring the earliest file.

    Statements have no IDs, so the key is a line's content plus its occurrence number within its
    file. This preserves identical purchases while removing duplicates from overlapping downloads.
    """
    content_sql = (
        f"concat_ws('~', txn_date, txn_amount, coalesce(txn_name, ''), {PARENT})"
    )
    occurrence_window = Window.partitionBy("file_id", "file_path", "content").orderBy(
        "record_no"
    )
    keyed_lines = (
        drop_files.filter_valid_records(records)
        .withColumn("content", F.expr(content_sql))
        .withColumn(
            "txn_id",
            F.concat_ws("_", "content", F.row_number().over(occurrence_window)),
        )
        .drop("content", "record_no", "file_path")
    )
    return first_per_key(keyed_lines, ["txn_id"], ["file_id"])
