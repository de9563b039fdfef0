"""Merge the owners' income files and the ledger's income into one keyed table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.parsing import calendar_date, plain_decimal
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key
from hearthbook.plans.cleanup.rules import deduplicate_by_id
from hearthbook.plans.ledger.corrections import corrected_ledger
from hearthbook.session import (
    run_concurrently,
    materialise,
    repartition_small_scan,
    tidy,
)
from hearthbook.sources import drop_files
from hearthbook.sources.accounts import with_owner
from hearthbook.sources.drop_files import Field
from hearthbook.sources.sheets import Sheet
from hearthbook.sources.warehouse import Warehouse, conform_to_schema, make_backup_label
from hearthbook.tables import ACCOUNT_REF, DROP_FILES, INCOME, LEDGER, SHEET_EDITS

_INCOME_LABEL = "Income"

_FIELDS = {
    "txn_id": Field(required=True),
    "txn_date": Field(parse=calendar_date, required=True),
    "txn_amount": Field(parse=plain_decimal, required=True),
    "payer": Field(),
    "memo": Field(),
}

INCOME_REPORT = Sheet(
    "income_report",
    {"Date": "txn_date", "Amount": "txn_amount", "Key": "txn_id"},
    order={"txn_id": F.desc},
    tab="owner_name",
)

# Ledger IDs are not chronological, so this report sorts by date first.
INCOME_BY_DATE = replace(
    INCOME_REPORT, name="income_by_date", order={"txn_date": F.desc, "txn_id": F.desc}
)


@tidy
def income_ledger(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert new IDs from ``income/<owner>/*.csv``, then publish and return the income report."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    store_income(
        warehouse, repartition_small_scan(warehouse.read(DROP_FILES)), run_date
    )
    income = warehouse.read(INCOME).select(
        "txn_id", "owner_name", "txn_date", "txn_amount"
    )
    return INCOME_REPORT.publish_numbered(warehouse, income).selectExpr(
        "txn_id", "* EXCEPT (txn_id)"
    )


@tidy
def extract_income(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge ledger income with the income files, then publish and return a report per owner.

    Ledger payments that match a file record by ID, or by owner, date and amount, are skipped as
    duplicates. ``origin`` indicates whether a row comes from a ``file`` or from the ``ledger``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    store_income(
        warehouse, repartition_small_scan(warehouse.read(DROP_FILES)), run_date
    )
    payment_key = ["owner_name", "txn_date", "txn_amount"]
    file_payments = (
        warehouse.read(INCOME)
        .filter("file_id IS NOT NULL")
        .select(payment_key)
        .distinct()
    )
    unmatched = lookup_join(
        read_ledger_income(warehouse), file_payments, payment_key, "left_anti"
    )
    warehouse.insert_new(
        INCOME, materialise(unmatched), make_backup_label("extract", run_date)
    )

    origin_sql = "nvl2(file_id, 'file', 'ledger') AS origin"
    income = warehouse.read(INCOME).selectExpr("txn_id", *payment_key, origin_sql)
    report = INCOME_BY_DATE.publish_numbered(warehouse, income, "origin")
    return report.selectExpr("txn_id", "* EXCEPT (txn_id)")


def read_ledger_income(warehouse: Warehouse) -> DataFrame:
    """Return corrected ledger income, one row per ID, with its owner and inflows as positive."""
    corrected = deduplicate_by_id(
        corrected_ledger(warehouse.read(LEDGER), warehouse.read(SHEET_EDITS))
    )
    income = corrected.filter(F.col("txn_cat") == _INCOME_LABEL)
    owner_income = with_owner(
        income.dropna(subset=["txn_date", "txn_amount"]), warehouse.read(ACCOUNT_REF)
    )
    return owner_income.selectExpr(
        "txn_id", "owner_name", "txn_date", "-txn_amount AS txn_amount"
    )


def income_records(files: DataFrame) -> DataFrame:
    """Parse and validate the income files. Undeclared columns go into ``other_fields``."""
    income_files = drop_files.filter_files_by_path(files, "income/{owner_name}/*.csv")
    return drop_files.read_records(income_files, _FIELDS, others_into="other_fields")


def deduplicate_income_records(records: DataFrame) -> DataFrame:
    """Keep the first valid record per ID across all owners, ignoring restated amounts."""
    deduplicated = first_per_key(
        drop_files.filter_valid_records(records), INCOME.key, drop_files.ARRIVAL_ORDER
    )
    return conform_to_schema(deduplicated, INCOME)


def store_income(warehouse: Warehouse, files: DataFrame, run_date: date | None) -> None:
    """Insert new income records from ``files`` and quarantine the rejected ones."""
    records = materialise(income_records(files))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_new(
            INCOME,
            deduplicate_income_records(records),
            make_backup_label("import", run_date),
        ),
        lambda: drop_files.quarantine_rejected(warehouse, "income", records),
    )
