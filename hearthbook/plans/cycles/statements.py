"""Statement cycle: ingest dropped files and manual categories; publish owner tabs and reports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import period
from hearthbook.plans.balances.filled import store_filled_balances
from hearthbook.plans.balances.rollups import publish_balance_report
from hearthbook.plans.cycles.stages import Run
from hearthbook.plans.statements import income, lines, review
from hearthbook.session import materialise
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import DROP_FILES, INCOME, STATEMENT_TXNS

# Files that landed before this timestamp form the backlog, loaded before any sheet was reviewed.
BACKLOG_END = datetime(2024, 6, 10, tzinfo=UTC)

_CYCLE = "statements"


def run_statement_cycle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = period.AS_OF,
    landed_before: datetime | None = None,
    pull_categories: bool = True,
    start: date = period.BALANCE_FILES_START,
) -> DataFrame:
    """Pull categories, import statement, income and balance files, and write tabs and reports.

    Returns the statement table, in which ``added_in`` is the number of the run that added a line.
    Categories are pulled first, so they apply only to lines published by an earlier run. Backups
    are dated by the ``landed_before`` cutoff if given, otherwise by ``as_of``. An interrupted run
    resumes from its unfinished stage when called again with the same ``work_dir``.
    Balances are filled from ``start`` to ``as_of``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    files, run_date = warehouse.read(DROP_FILES), as_of
    if landed_before:
        files, run_date = (
            files.filter(F.col("landed_at") < landed_before),
            landed_before.date(),
        )
    run = Run(warehouse, _CYCLE)

    def import_categories() -> None:
        review.store_categories(warehouse, review.save_pulled_rows(warehouse), run_date)

    def process_statements() -> None:
        lines.import_files(warehouse, files, run_date, run.number)
        review.OWNER_TABS.publish(
            warehouse, materialise(review.read_lines_with_owner(warehouse))
        )

    def process_income() -> None:
        income.store_income(warehouse, files, run_date)
        income.INCOME_REPORT.publish(warehouse, warehouse.read(INCOME))

    def process_balances() -> None:
        filled_balances = store_filled_balances(
            warehouse, files, start, as_of, run_date
        )
        publish_balance_report(warehouse, filled_balances)

    if pull_categories:
        run.stage("categories", import_categories)
    run.stage(
        "import and deliver", process_statements, process_income, process_balances
    )
    run.finish()
    return warehouse.read(STATEMENT_TXNS).select(
        *review.CATEGORISED_LINE_COLUMNS, "added_in"
    )


def refresh_statements(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = period.AS_OF,
    backlog_end: datetime = BACKLOG_END,
    start: date = period.BALANCE_FILES_START,
) -> DataFrame:
    """Refresh the statement tables, loading the backlog first on the initial run."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    if Run(warehouse, _CYCLE).number == 1:
        run_statement_cycle(
            spark,
            data_dir,
            warehouse.work_dir,
            as_of,
            backlog_end,
            pull_categories=False,
            start=start,
        )
    return run_statement_cycle(spark, data_dir, warehouse.work_dir, as_of, start=start)
