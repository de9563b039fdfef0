"""Explicit schemas and keys for all tables. Schemas are never inferred from the data.

Amounts are exact decimals, so totals do not depend on partitioning; positive amounts are outflows.
``seq`` defines the row order within a table and may have gaps.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY_TYPE = "DECIMAL(18,2)"
TOTAL_TYPE = "DECIMAL(28,2)"


@dataclass(frozen=True)
class ChangeSpec:
    """Update rules for a table: rows are matched by the ``on`` key and only ``columns`` change.

    If ``columns`` is empty, each change is a full-row upsert.
    """

    on: tuple[str, ...]
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and non-null merge key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    changes: ChangeSpec | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def named(self, name: str) -> Table:
        """Return a copy of this definition with a different table name."""
        return replace(self, name=name)

    def only(self, *columns: str) -> Table:
        """Return a copy with only the given columns."""
        return replace(self, types={column: self.types[column] for column in columns})

    def plus(self, **types: str) -> Table:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, types={**self.types, **types})

    def of_changes(self) -> Table:
        """Return the table definition for this table's change log."""
        change_columns = (*self.changes.on, *(self.changes.columns or self.types))
        return self.only(
            *(column for column in self.types if column in change_columns)
        ).plus(revision="INT")


# Configuration and manually maintained reference tables.

FEED_SOURCES = Table(
    "feed_sources",
    {"source_name": "STRING", "is_linked": "BOOLEAN", "is_disabled": "BOOLEAN"},
)

ACCOUNT_REF = Table(
    "account_ref",
    {
        "seq": "BIGINT",
        "account_name_parent": "STRING",
        "account_sheet": "STRING",
        "account_txns_include": "BOOLEAN",
        "balance_type": "STRING",
        "owner_name": "STRING",
    },
)

BLOCKLIST = Table("blocklist", {"entry_kind": "STRING", "entry_value": "STRING"})

# Landing tables for incoming data.

FEED_RESPONSES = Table(
    "feed_responses",
    {
        "fetch_id": "BIGINT",
        "source_name": "STRING",
        "feed_kind": "STRING",
        "page_no": "INT",
        "fetched_at": "TIMESTAMP",
        "window_start": "DATE",
        "window_end": "DATE",
        "response_body": "STRING",
    },
    key=("fetch_id", "feed_kind", "page_no"),
)

DROP_FILES = Table(
    "drop_files",
    {
        "file_id": "BIGINT",
        "landed_at": "TIMESTAMP",
        "file_path": "STRING",
        "file_text": "STRING",
    },
    key=("file_id",),
)

REVIEW_ROWS = Table(
    "review_rows",
    {
        "pull_id": "BIGINT",
        "row_no": "INT",
        "tab_name": "STRING",
        "pulled_at": "TIMESTAMP",
        "cells": "ARRAY<STRING>",
    },
    key=("pull_id", "row_no"),
)

# Tables written by the ledger cycle.

RAW_TXNS = Table(
    "raw_txns",
    {
        "seq": "BIGINT",
        "account_id": "STRING",
        "txn_id": "STRING",
        "txn_date": "DATE",
        "txn_name": "STRING",
        "merchant_name": "STRING",
        "txn_amount": MONEY_TYPE,
        "feed_cat": "STRING",
        "feed_cat_detail": "STRING",
        "create_dt": "DATE",
        "raw_data": "STRING",
        "archive_dt": "DATE",
        "is_current": "BOOLEAN",
    },
    key=("txn_id",),
    changes=ChangeSpec(("seq",), ("archive_dt", "is_current")),
)

ACCOUNT_INFO = Table(
    "account_info",
    {
        "account_id": "STRING",
        "account_name": "STRING",
        "account_name_parent": "STRING",
        "account_name_ofcl": "STRING",
        "account_type": "STRING",
        "account_subtype": "STRING",
        "account_number": "STRING",
    },
    key=("account_id",),
)

RAW_BALANCES = Table(
    "raw_balances",
    {
        "account_id": "STRING",
        "account_name": "STRING",
        "bal_available": MONEY_TYPE,
        "bal_limit": MONEY_TYPE,
        "bal_currency_code": "STRING",
        "bal_current": MONEY_TYPE,
        "bal_date": "DATE",
        "raw_data": "STRING",
    },
    key=("account_id", "bal_date"),
)

LEDGER = Table(
    "ledger_txns",
    {
        "seq": "BIGINT",
        "txn_id": "STRING",
        "account_id": "STRING",
        "txn_name": "STRING",
        "txn_date": "DATE",
        "txn_amount": MONEY_TYPE,
        "account_name_parent": "STRING",
        "account_name": "STRING",
        "txn_cat": "STRING",
        "txn_cat_flag": "BOOLEAN",
    },
    key=("txn_id",),
    changes=ChangeSpec(("seq",), ("txn_cat", "txn_cat_flag", "txn_date", "txn_amount")),
)

SHEET_EDITS = Table(
    "sheet_edits",
    {
        "seq": "BIGINT",
        "txn_id": "STRING",
        "txn_date": "DATE",
        "txn_amount": MONEY_TYPE,
        "txn_name": "STRING",
        "account_name_parent": "STRING",
        "txn_cat": "STRING",
        "txn_cat_flag": "BOOLEAN",
    },
    key=("txn_id",),
    changes=ChangeSpec(("txn_id",)),
)

TRAINING_LABELS = Table(
    "training_labels",
    {"seq": "BIGINT", "txn_id": "STRING", "txn_name": "STRING", "txn_cat": "STRING"},
    key=("txn_id",),
)

STORED_TABLES = (
    RAW_TXNS,
    ACCOUNT_INFO,
    RAW_BALANCES,
    LEDGER,
    SHEET_EDITS,
    TRAINING_LABELS,
)

# The same tables with a lineage column: the fetch or pull that loaded each row, if any.
FETCHED_TXNS = RAW_TXNS.plus(fetch_id="BIGINT")
FETCHED_BALANCES = RAW_BALANCES.plus(fetch_id="BIGINT")
PULLED_EDITS = SHEET_EDITS.plus(pull_id="BIGINT")

BALANCE_HISTORY = Table(
    "balance_history",
    {
        "account_name_parent": "STRING",
        "bal_date": "DATE",
        "bal_processed": TOTAL_TYPE,
        "stored_on": "DATE",
    },
    key=("account_name_parent", "bal_date"),
)

# Tables written by the statement cycle.

STATEMENT_TXNS = Table(
    "statement_txns",
    {
        "txn_id": "STRING",
        "account_name_parent": "STRING",
        "txn_date": "DATE",
        "txn_name": "STRING",
        "txn_amount": MONEY_TYPE,
        "addl_desc": "STRING",
        "addl_cat": "STRING",
        "addl_post_date": "STRING",
        "file_id": "BIGINT",
        "txn_cat": "STRING",
        "txn_cond_fmt": "STRING",
        "added_in": "INT",
    },
    key=("txn_id",),
    changes=ChangeSpec(("txn_id",), ("txn_cat", "txn_cond_fmt")),
)

INCOME = Table(
    "income",
    {
        "txn_id": "STRING",
        "owner_name": "STRING",
        "txn_date": "DATE",
        "txn_amount": MONEY_TYPE,
        "payer": "STRING",
        "memo": "STRING",
        "other_fields": "MAP<STRING,STRING>",
        "file_id": "BIGINT",
    },
    key=("txn_id",),
)

BALANCE_OBSERVATIONS = Table(
    "balance_observations",
    {
        "account_name_parent": "STRING",
        "bal_date": "DATE",
        "balance": MONEY_TYPE,
        "file_id": "BIGINT",
    },
    key=("account_name_parent", "bal_date"),
)
