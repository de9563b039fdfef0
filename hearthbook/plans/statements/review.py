"""Export statement lines to their owners' tabs and sync manually entered categories back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.plans.statements.lines import (
    LINE_COLUMNS,
    read_statement_lines,
    store_lines,
)
from hearthbook.session import run_concurrently, tidy
from hearthbook.sources import review_grid
from hearthbook.sources.accounts import PARENT, with_owner
from hearthbook.sources.sheets import Sheet
from hearthbook.sources.warehouse import Warehouse, make_backup_label
from hearthbook.tables import ACCOUNT_REF, REVIEW_ROWS, STATEMENT_TXNS

# Conditional-format marker for manually categorised lines.
COMPLETE = "Complete"

# Keys begin with the date, so descending keys put the newest line first.
OWNER_TABS = Sheet(
    "owner_tabs",
    {
        "Date": "txn_date",
        "Amount": "txn_amount",
        "Description": "txn_name",
        "Account": PARENT,
        "Category": "txn_cat",
        "Key": "txn_id",
        "Format": "txn_cond_fmt",
    },
    order={"txn_id": F.desc},
    tab="owner_name",
)

CATEGORISED_LINE_COLUMNS = [*LINE_COLUMNS, "txn_cat", "txn_cond_fmt"]


@tidy
def sync_statement_categories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert any new statement lines, apply the sheet's categories, and return the table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    pulled_rows, _ = run_concurrently(
        spark,
        lambda: save_pulled_rows(warehouse),
        lambda: store_lines(warehouse, read_statement_lines(warehouse), run_date),
    )
    return store_categories(warehouse, pulled_rows, run_date).select(
        *CATEGORISED_LINE_COLUMNS
    )


@tidy
def export_owner_tabs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Sync categories to avoid overwriting edits, then publish and return the owners' tabs."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    sync_statement_categories(spark, data_dir, warehouse.work_dir, run_date)
    return OWNER_TABS.publish_numbered(warehouse, read_lines_with_owner(warehouse))


def save_pulled_rows(warehouse: Warehouse) -> DataFrame:
    """Save the latest sheet row per key, across all tabs and pulls, as ``pulled_rows``."""
    grid = review_grid.parse_grid_rows(warehouse.read(REVIEW_ROWS))
    return warehouse.save("pulled_rows", review_grid.get_latest_rows(grid))


def store_categories(
    warehouse: Warehouse, pulled_rows: DataFrame, run_date: date | None
) -> DataFrame:
    """Apply the categories in ``pulled_rows`` to the stored lines and return the table."""
    updates = get_category_updates(warehouse.read(STATEMENT_TXNS), pulled_rows)
    warehouse.amend(STATEMENT_TXNS, updates, make_backup_label("categories", run_date))
    return warehouse.read(STATEMENT_TXNS)


def get_category_updates(lines: DataFrame, pulled_rows: DataFrame) -> DataFrame:
    """Return the non-null sheet categories that differ from the stored ones, marked complete."""
    sheet_categories = pulled_rows.selectExpr("txn_id", "txn_cat AS typed")
    changed_lines = lines.join(sheet_categories, "txn_id").filter("typed != txn_cat")
    return changed_lines.selectExpr(
        "txn_id", "typed AS txn_cat", f"'{COMPLETE}' AS txn_cond_fmt"
    )


def read_lines_with_owner(warehouse: Warehouse) -> DataFrame:
    """Return the stored lines with their parent's owner, dropping lines that have none."""
    return with_owner(
        warehouse.read(STATEMENT_TXNS).select(*CATEGORISED_LINE_COLUMNS),
        warehouse.read(ACCOUNT_REF),
    )
