"""Compact tables to keep reads fast as runs accumulate in a work directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthbook.session import run_concurrently
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.transactions import COUNTED_TXNS, DAILY_NET
from hearthbook.tables import (
    FETCHED_BALANCES,
    FETCHED_TXNS,
    LEDGER,
    PULLED_EDITS,
    STATEMENT_TXNS,
    Table,
)

_GROWING_TABLES = (
    FETCHED_TXNS,
    FETCHED_BALANCES,
    LEDGER,
    PULLED_EDITS,
    STATEMENT_TXNS,
    COUNTED_TXNS,
    DAILY_NET,
)


def fold_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    share: float = 0.2,
    most_folders: int = 200,
) -> DataFrame:
    """Compact tables by rewriting them with their changes applied; return a per-table report.

    A table is compacted when its change count exceeds ``share`` of its row count, or it spans more
    than ``most_folders`` folders. Its contents stay the same, and the ``before_folding`` backup
    retains the change records.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)

    def compact_if_needed(table: Table) -> tuple:
        df = warehouse.read(table)
        n_folders = len(warehouse.folders(table.name))
        n_rows = df.count()
        n_changes = warehouse.read_changes(table).count() if table.changes else 0
        needs_compaction = n_changes > share * n_rows or n_folders > most_folders
        if needs_compaction:
            warehouse.replace(table, df, "before_folding")
        return table.name, n_rows, n_changes, n_folders, needs_compaction

    report = run_concurrently(
        spark, *(partial(compact_if_needed, table) for table in _GROWING_TABLES)
    )
    schema = "table_name STRING, row_count BIGINT, changes BIGINT, folders INT, folded BOOLEAN"
    return spark.createDataFrame(report, schema)
