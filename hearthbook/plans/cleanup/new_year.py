"""Archive rows dated before the start of a new year to keep the stored tables small."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import period
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.operators.keyed import first_per_key, union_all
from hearthbook.operators.ordered import number_rows
from hearthbook.operators.places import filter_by_position
from hearthbook.plans.categories.training import confirmed_labels
from hearthbook.plans.cycles.stages import Run
from hearthbook.session import run_concurrently, materialise
from hearthbook.sources.removals import remove_listed
from hearthbook.sources.warehouse import Warehouse, make_backup_label
from hearthbook.tables import (
    FETCHED_BALANCES,
    FETCHED_TXNS,
    LEDGER,
    PULLED_EDITS,
    TRAINING_LABELS,
    Table,
)

# In order of precedence for resolving an id's date.
_TRANSACTION_TABLES = (LEDGER, FETCHED_TXNS, PULLED_EDITS)
_TABLES = (*_TRANSACTION_TABLES, FETCHED_BALANCES, TRAINING_LABELS)


def start_new_year(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = period.NEW_YEAR,
) -> DataFrame:
    """Archive rows dated before ``start``; return archived and retained row counts per id.

    All rows for an id are archived together, based on its date in the ledger, falling back to the
    stored transactions and then the corrections. Ids without a date are retained. The training set
    is archived in full and rebuilt from the retained confirmed rows. Complete rows are written to
    ``archive/<start>/<table>`` before any table is modified. The job runs once per ``start``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    backup_label = make_backup_label("before_new_year", start)

    def read_rows_for_ids(table: Table, ids: DataFrame) -> DataFrame:
        df = warehouse.read_placed(table)
        return filter_by_position(
            df, salted_lookup_join(df, ids, "txn_id", "left_semi", ["seq"])
        )

    def write_archives() -> None:
        old_ids = materialise(get_ids_before(warehouse, start))
        read_tasks = (
            partial(read_rows_for_ids, table, old_ids) for table in _TRANSACTION_TABLES
        )
        archive_dfs = run_concurrently(spark, *read_tasks)
        archive_dfs.append(
            warehouse.read(FETCHED_BALANCES).filter(F.col("bal_date") < start)
        )
        archive_dfs.append(warehouse.read(TRAINING_LABELS))
        archive_tables = (get_archive_table(table, start) for table in _TABLES)
        run_concurrently(
            spark,
            *(
                partial(warehouse.replace, *pair)
                for pair in zip(archive_tables, archive_dfs)
            ),
        )

    def remove_transactions(table: Table) -> None:
        archived = warehouse.read(get_archive_table(table, start)).withColumn(
            "reason", F.lit("archived")
        )
        remove_listed(warehouse, table, archived, backup_label)

    def remove_balances() -> None:
        archived = warehouse.read(get_archive_table(FETCHED_BALANCES, start))
        retained = warehouse.read(FETCHED_BALANCES).join(
            archived, list(FETCHED_BALANCES.key), "left_anti"
        )
        warehouse.replace(FETCHED_BALANCES, retained)

    def rebuild_training_labels() -> None:
        confirmed = confirmed_labels(warehouse.read(LEDGER))
        warehouse.replace(
            TRAINING_LABELS, number_rows(confirmed, [], ["txn_id"], "seq")
        )

    removal_tasks = (
        partial(remove_transactions, table) for table in _TRANSACTION_TABLES
    )
    run = Run(warehouse, f"new_year/{start}")
    run.stage(
        "back up",
        *(partial(warehouse.back_up, table, backup_label) for table in _TABLES),
    )
    run.stage("archive", write_archives)
    run.stage("remove", *removal_tasks, remove_balances)
    run.stage("learn", rebuild_training_labels)
    return _count_archived_and_stored(warehouse, start)


def get_archive_table(table: Table, start: date) -> Table:
    """Return the table holding the rows archived from ``table`` at the ``start`` cutoff."""
    return table.named(f"archive/{start}/{table.name}")


def get_ids_before(warehouse: Warehouse, start: date) -> DataFrame:
    """Return the ids whose first row, by table precedence then seq, is dated before ``start``."""
    dates = union_all(
        warehouse.read(table).select(
            "txn_id", "txn_date", "seq", F.lit(rank).alias("rank")
        )
        for rank, table in enumerate(_TRANSACTION_TABLES)
    )
    resolved_dates = first_per_key(dates, ["txn_id"], ["rank", "seq"])
    return resolved_dates.filter(F.col("txn_date") < start).select("txn_id")


def _count_archived_and_stored(warehouse: Warehouse, start: date) -> DataFrame:
    df = union_all(
        warehouse.read(source_table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key[0]).alias("row_id"),
            F.lit(source_table is not table).alias("is_archived"),
        )
        for table in _TABLES
        for source_table in (table, get_archive_table(table, start))
    )
    return df.groupBy("table_name", "row_id").agg(
        F.expr("count_if(is_archived) AS archived_rows"),
        F.expr("count_if(NOT is_archived) AS stored_rows"),
    )
