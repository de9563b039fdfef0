"""Import statement files into one keyed table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import union_all, unseen
from hearthbook.plans.statements.layouts import (
    LAYOUTS,
    Layout,
    build_statement_lines,
    statement_records,
)
from hearthbook.session import (
    run_concurrently,
    materialise,
    repartition_small_scan,
    tidy,
)
from hearthbook.sources import drop_files
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.large_files import read_in_parts
from hearthbook.sources.warehouse import Warehouse, conform_to_schema, make_backup_label
from hearthbook.tables import DROP_FILES, STATEMENT_TXNS

# Default category and conditional-format marker for unreviewed lines.
NO_CATEGORY = "No Category"
NEW = "New"

# Columns common to all layouts.
LINE_COLUMNS = ["txn_id", PARENT, "txn_date", "txn_name", "txn_amount"]


def import_statements(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Insert new lines from all statement files and return the statement table.

    The table's previous contents are backed up under ``run_date``, which defaults to today.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    import_files(warehouse, warehouse.read(DROP_FILES), run_date)
    return warehouse.read(STATEMENT_TXNS).drop("txn_cat", "txn_cond_fmt", "added_in")


@tidy
def import_statement_folder(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import raw statement files of any size, record by record, and return the stored lines.

    Reads ``statements/<layout>/<parent>/*.csv`` under ``folder``, which defaults to ``data_dir``.
    Lines get the same IDs as they would from drop files, so both import methods can be mixed.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    file_parts = read_in_parts(spark, folder or warehouse.data_dir)
    store_records(warehouse, materialise(statement_records(file_parts)), run_date=None)
    return warehouse.read(STATEMENT_TXNS).select(*LINE_COLUMNS)


def import_files(
    warehouse: Warehouse,
    files: DataFrame,
    run_date: date | None,
    run_no: int | None = None,
) -> None:
    """Stage each layout's records with its own schema, then union and store them."""

    def stage_layout(layout: Layout) -> DataFrame:
        return warehouse.save(
            f"staged/{layout.name}", statement_records(files, [layout])
        )

    staged = run_concurrently(
        warehouse.spark, *(partial(stage_layout, layout) for layout in LAYOUTS)
    )
    store_records(warehouse, union_all(staged), run_date, run_no)


def store_records(
    warehouse: Warehouse,
    records: DataFrame,
    run_date: date | None,
    run_no: int | None = None,
) -> None:
    """Insert new lines from ``records`` and quarantine the rejected records."""
    run_concurrently(
        warehouse.spark,
        lambda: store_lines(
            warehouse, build_statement_lines(records), run_date, run_no
        ),
        lambda: drop_files.quarantine_rejected(warehouse, "statements", records),
    )


def store_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    run_date: date | None,
    run_no: int | None = None,
) -> None:
    """Insert new ``lines`` as unreviewed. Re-importing a line never resets its category."""
    defaults = {"txn_cat": NO_CATEGORY, "txn_cond_fmt": NEW, "added_in": run_no}
    incoming = lines.withColumns(
        {column: F.lit(value) for column, value in defaults.items()}
    )
    # All files are re-read, so pre-filtering the stored IDs to the incoming ones would save nothing.
    new_lines = unseen(
        conform_to_schema(incoming, STATEMENT_TXNS),
        warehouse.read(STATEMENT_TXNS),
        STATEMENT_TXNS.key,
    )
    warehouse.append(STATEMENT_TXNS, new_lines, make_backup_label("import", run_date))


def read_statement_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines of all statement files without storing them."""
    return build_statement_lines(
        statement_records(repartition_small_scan(warehouse.read(DROP_FILES)))
    )
