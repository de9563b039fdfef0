"""Delete rows from a table and log the removals so they can be propagated to derived data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthbook.operators.keyed import union_all
from hearthbook.operators.places import ROW_POSITION, flag_by_position
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import Table


def get_removal_log_table(table: Table) -> Table:
    """Return the append-only removal log for ``table``. A restart may log a row more than once."""
    column_types = {"row_seq": "BIGINT", "txn_id": "STRING", "reason": "STRING"}
    return Table(f"removed/{table.name}", column_types)


def remove_rows(
    warehouse: Warehouse, table: Table, flagged_df: DataFrame, backup: str
) -> None:
    """Delete rows with a non-null ``reason``, given all of the table's rows as ``flagged_df``.

    Removals are logged first, so a crash cannot leave one unlogged. If there is nothing to delete,
    the table and its backup are left unchanged.
    """
    removals = flagged_df.filter("reason IS NOT NULL").selectExpr(
        "seq AS row_seq", "txn_id", "reason"
    )
    if not warehouse.append(get_removal_log_table(table), removals).isEmpty():
        warehouse.replace(
            table, flagged_df.filter("reason IS NULL").drop("reason"), backup
        )


def remove_listed(
    warehouse: Warehouse, table: Table, removals: DataFrame, backup: str
) -> None:
    """Like :func:`remove_rows`, given the ``seq``, ``txn_id`` and ``reason`` of rows to delete.

    Only ``seq`` is joined, so retained rows are copied without a shuffle.
    """
    df = warehouse.read_placed(table)
    flagged_df = flag_by_position(
        df, df.join(removals, "seq", "left_semi"), "goes"
    ).drop(ROW_POSITION)
    if not flagged_df.filter("goes").isEmpty():
        warehouse.append(
            get_removal_log_table(table),
            removals.selectExpr("seq AS row_seq", "txn_id", "reason"),
        )
        warehouse.replace(table, flagged_df.filter("NOT goes").drop("goes"), backup)


class RemovalTracker:
    """Track rows removed from ``tables`` since the last checkpoint of the consumer ``name``."""

    def __init__(self, warehouse: Warehouse, name: str, tables: Sequence[Table]):
        log_tables = {table.name: get_removal_log_table(table) for table in tables}
        self._progress = {
            table_name: ConsumerProgress(
                warehouse, f"{name}/{log_table.name}", log_table
            )
            for table_name, log_table in log_tables.items()
        }

    def is_due(self) -> bool:
        """Return whether there are unprocessed removals."""
        return any(progress.new_folders for progress in self._progress.values())

    def rows_of(self, table: Table) -> DataFrame:
        """Return the ``seq`` of each row removed from ``table``."""
        return self._progress[table.name].new_rows().selectExpr("row_seq AS seq")

    def ids(self) -> DataFrame:
        """Return the distinct ``txn_id`` values of rows removed from any tracked table."""
        removals = union_all(
            progress.new_rows() for progress in self._progress.values()
        )
        return removals.select("txn_id").distinct()

    def mark_taken(self) -> None:
        """Mark the pending removals as processed by the consumer."""
        for progress in self._progress.values():
            progress.mark_taken()
