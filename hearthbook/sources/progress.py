"""Checkpoints for a table's incremental consumers, such as indexes, aggregates and streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import resolve_hadoop_path
from hearthbook.sources.warehouse import CHANGES, Warehouse
from hearthbook.tables import Table


class ConsumerProgress:
    """Track which folders of ``table`` the consumer ``name`` has not yet processed.

    If a folder was removed since the last checkpoint (e.g. by a cleanup or restore), or the table's
    files in the data folder changed, ``starts_over`` is true and the whole table must be
    reprocessed. Updates to stored rows are tracked only if ``with_changes`` is set, and the data
    folder only if ``with_given`` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        table: Table,
        with_changes: bool = False,
        with_given: bool = True,
    ):
        self._books, self._table = warehouse, table
        self._journal = warehouse.journal(f"progress/{name}")
        input_folder = warehouse.given_folder(table)
        self._present = {
            folder: self._version(folder) if folder == input_folder else ""
            for folder in warehouse.folders(table.name)
            if (with_changes or not folder.endswith(CHANGES))
            and (with_given or folder != input_folder)
        }
        self.notes = self._journal.latest() or {}
        processed = self.notes.pop("taken", None)
        self.starts_over = (
            processed is None or not processed.items() <= self._present.items()
        )
        self._taken = [] if self.starts_over else list(processed)
        self.new_folders = [
            folder for folder in self._present if folder not in self._taken
        ]

    def is_due(self) -> bool:
        """Return whether the consumer is behind the table; always true on its first run."""
        return self.starts_over or bool(self.new_folders)

    def new_rows(self) -> DataFrame:
        """Read the rows added since the last checkpoint, without scanning existing rows."""
        return self._books.read_folders(self._table, self.new_folders)

    def touched(self) -> DataFrame:
        """Return the merge keys of inserted or updated rows."""
        keys = self._table.only(*self._table.changes.on)
        return self._books.spark.read.schema(keys.ddl).parquet(*self.new_folders)

    def difference(self) -> DataFrame:
        """Return a changelog with ``sign`` 1 for inserts and post-images, and -1 for pre-images.

        Finding the updated rows scans the table, but shuffles it only if there are too many to
        broadcast.
        """
        warehouse, table = self._books, self._table
        changelog = self.new_rows().withColumn("sign", F.lit(1))
        change_folders = [
            folder for folder in self.new_folders if folder.endswith(CHANGES)
        ]
        if change_folders and self._taken:
            join_keys = list(table.changes.on)
            updated_keys = warehouse.spark.read.schema(
                table.only(*join_keys).ddl
            ).parquet(*change_folders)
            for sign, folders in ((-1, self._taken), (1, self._taken + change_folders)):
                rows = warehouse.read_folders(table, folders).join(
                    updated_keys, join_keys, "left_semi"
                )
                changelog = changelog.unionByName(rows.withColumn("sign", F.lit(sign)))
        return changelog

    def mark_taken(self, **metadata: object) -> None:
        """Commit the consumer's checkpoint, storing ``metadata`` for its next run."""
        self._journal.add({**metadata, "taken": self._present})

    @contextmanager
    def taking(self, **metadata: object) -> Iterator[None]:
        """Guard non-idempotent work: commit on success, and force a full rebuild after failure."""
        self._journal.add({})
        yield
        self.mark_taken(**metadata)

    def _version(self, folder: str) -> str:
        file_system, path = resolve_hadoop_path(self._books.spark, folder)
        size = file_system.getContentSummary(path).getLength()
        return f"{size}@{file_system.getFileStatus(path).getModificationTime()}"
