"""Versioned Parquet tables. Writes add directories and never overwrite or delete existing ones."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators import keyed
from hearthbook.operators.overlay import apply_latest_changes
from hearthbook.operators.places import NULL_POSITION, ROW_POSITION, with_row_position
from hearthbook.session import (
    resolve_hadoop_path,
    observe_metrics,
    prepare_session,
    get_shared_dir,
)
from hearthbook.sources.journal import Journal
from hearthbook.tables import Table

# Default label for the backup created by a write.
PREVIOUS_BACKUP = "previous"

# Suffix of directories that contain row-level change records.
CHANGES = ".changes"

# Sentinel in a table's list of parts that refers to the input table in the data directory.
_GIVEN = "given"

# Rows contain JSON payloads, which zstd compresses much better than the default codec.
_CODEC = "zstd"

_WriteMode = Literal["replace", "append", "amend"]


def make_backup_label(stage: str, run_date: date | None) -> str:
    """Build a backup label from a stage name and run date, using today if the date is None."""
    return f"{run_date or date.today()}_{stage}"


class Warehouse:
    """Table store that combines input tables in ``data_dir`` with changes in ``work_dir``.

    ``data_dir`` contains ``<table>.parquet`` and is read-only. Each write goes to a new directory
    under ``work_dir/<table>`` and is committed once the table's journal lists that directory. As a
    result, writes are atomic, appends write only the new rows, and backups are directory lists
    rather than copies. DataFrames read before a write are unaffected by it. A no-op write does not
    move an existing backup label, so rerunning a job preserves its backups.

    If ``work_dir`` is omitted, writes go to a new directory under ``spark.checkpoint.dir``. This is
    a dry run, isolated from other jobs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        file_system, data_path = resolve_hadoop_path(spark, str(data_dir))
        if not file_system.exists(data_path):
            raise FileNotFoundError(f"The data folder {data_dir} does not exist")
        prepare_session(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.work_dir = str(
            work_dir or f"{get_shared_dir(spark)}/hearthbook-{uuid.uuid4().hex}"
        )
        self.is_trial = not work_dir

    def folders(self, name: str, backup: str | None = None) -> list[str]:
        """Return the paths that make up a table or report, or one of its backups."""
        return [self._path(name, part) for part in self._parts(name, backup)]

    def given_folder(self, table: Table) -> str:
        """Return the table's input path in ``data_dir``."""
        return self._path(table.name, _GIVEN)

    def backups(self, table: Table) -> list[str]:
        """Return the table's backup labels in sorted order."""
        return sorted(self._state(table.name)["backups"])

    def has_written(self, table: Table) -> bool:
        """Return whether the table has ever been created or modified in ``work_dir``."""
        return self.journal(table.name).latest() is not None

    def includes_given(self, table: Table) -> bool:
        """Return whether the current table version still includes the input in ``data_dir``."""
        return _GIVEN in self._parts(table.name, None)

    def differs_from(self, table: Table, backup: str) -> bool:
        """Return True if the table has changed since the backup or the backup does not exist."""
        state = self._state(table.name)
        return state["parts"] != state["backups"].get(backup)

    def last_seq(self, table: Table) -> Column:
        """Return the table's ``seq`` high-water mark, used to avoid reusing sequence numbers."""
        committed_seq = F.lit(self._state(table.name).get("last_seq", 0)).cast("BIGINT")
        if not self.includes_given(table):
            return committed_seq
        input_df = self.read_folders(table, [self.given_folder(table)])
        return F.greatest(committed_seq, keyed.last_seq(input_df))

    def read(self, table: Table, backup: str | None = None) -> DataFrame:
        """Read a table with its declared schema. Missing tables are empty; corrupt ones fail."""
        return self.read_folders(table, self.folders(table.name, backup))

    def read_placed(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but add row positions for :mod:`hearthbook.operators.places`."""
        return self.read_folders(table, self.folders(table.name), placed=True)

    def read_folders(
        self, table: Table, paths: Sequence[str], placed: bool = False
    ) -> DataFrame:
        """Read the specified table paths and apply any change records they contain."""
        scan = self._scan_placed if placed else self._scan
        change_paths = [path for path in paths if path.endswith(CHANGES)]
        base_df = scan(table, [path for path in paths if path not in change_paths])
        if not change_paths:
            return base_df
        changes_df = scan(table.of_changes(), change_paths)
        return apply_latest_changes(
            base_df, changes_df, table.changes, may_repeat=len(change_paths) > 1
        )

    def read_changes(self, table: Table, **extra_types: str) -> DataFrame:
        """Read the :meth:`amend` records, with ``revision``, since the table was last replaced."""
        change_paths = [
            path for path in self.folders(table.name) if path.endswith(CHANGES)
        ]
        return self._scan(table.of_changes().plus(**extra_types), change_paths)

    def read_output(self, name: str) -> DataFrame:
        """Read a job output written by :meth:`save`."""
        paths = self.folders(name)
        if not paths:
            raise FileNotFoundError(f"{name} has not been written to {self.work_dir}")
        return self.spark.read.parquet(*paths)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files from ``data_dir``, oldest first, skipping those superseded by a rewrite."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can match either a single file or a directory.
        stream_df = reader.parquet(f"{self.data_dir}/{{{table.name}.parquet}}")
        replaced_at = self._state(table.name).get("replaced_at")
        if replaced_at is None or self.includes_given(table):
            return stream_df
        return stream_df.filter(
            f"unix_millis(_metadata.file_modification_time) > {replaced_at}"
        )

    def create(self, table: Table) -> None:
        """Create an empty table, ignoring ``data_dir``, unless it exists in ``work_dir``."""
        if not self.has_written(table):
            self.replace(table, conform_to_schema(self.spark.range(0), table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        backup: str = PREVIOUS_BACKUP,
        change_condition: str | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        If ``change_condition`` is set and no row matches it, the write is treated as a no-op for
        backup purposes.
        """
        df = conform_to_schema(df, table, keep_others=True)
        return self._write(table, df, backup, "replace", change_condition)

    def append(
        self, table: Table, df: DataFrame, backup: str = PREVIOUS_BACKUP
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        if "seq" in table.types and "seq" not in df.columns:
            df = keyed.assign_sequence_numbers(df, self.last_seq(table), table.key)
        return self._write(
            table,
            conform_to_schema(df, table, keep_others=True),
            backup,
            "append",
            "true",
        )

    def insert_new(
        self, table: Table, df: DataFrame, backup: str = PREVIOUS_BACKUP
    ) -> DataFrame:
        """Insert and return the rows with new keys. ``df`` must have one row per key."""
        if self.folders(table.name):
            df = keyed.unseen(
                df,
                keyed.filter_by_incoming_keys(self.read(table), df, table.key),
                table.key,
            )
        return self.append(table, df, backup)

    def amend(
        self, table: Table, changes_df: DataFrame, backup: str = PREVIOUS_BACKUP
    ) -> DataFrame:
        """Append change records (at most one per row) as the next revision and return them."""
        revision = 1 + sum(path.endswith(CHANGES) for path in self.folders(table.name))
        revision_df = changes_df.withColumn("revision", F.lit(revision))
        conformed_df = conform_to_schema(
            revision_df, table.of_changes(), keep_others=True
        )
        return self._write(table, conformed_df, backup, "amend", "true")

    def quarantine(self, name: str, rejected_df: DataFrame, key: Sequence[str]) -> None:
        """Write distinct rejected rows to ``quarantine/<name>``, skipping existing keys."""
        table = Table(f"quarantine/{name}", dict(rejected_df.dtypes), tuple(key))
        self.insert_new(table, rejected_df.distinct())

    def save(
        self, name: str, df: DataFrame, backup: str = PREVIOUS_BACKUP
    ) -> DataFrame:
        """Save a job output, replacing its previous version, and return the written rows."""
        output_path = self._commit(name, df.write.parquet, backup, "replace")
        return self.spark.read.schema(df.schema).parquet(output_path)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace an output with a new directory written by ``write_fn`` and return its path."""
        return self._commit(name, write_fn, PREVIOUS_BACKUP, "replace")

    def back_up(self, table: Table, label: str) -> None:
        """Back up the current table version, replacing any existing backup with this label."""
        state = self._state(table.name)
        self._record(table.name, state, state["parts"], label)

    def back_up_once(self, table: Table, label: str) -> None:
        """Call :meth:`back_up` unless the label already exists."""
        if label not in self.backups(table):
            self.back_up(table, label)

    def restore(self, table: Table, label: str) -> None:
        """Restore a backup, saving the current version as the ``previous`` backup."""
        self._record(
            table.name,
            self._state(table.name),
            self._parts(table.name, label),
            PREVIOUS_BACKUP,
        )

    def journal(self, name: str) -> Journal:
        """Return the metadata journal for a table or pipeline cycle."""
        return Journal(self.spark, f"{self.work_dir}/{name}/_journal")

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0), table).limit(0)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _scan_placed(self, table: Table, paths: Sequence[str]) -> DataFrame:
        df = self._scan(table, paths)
        return (
            with_row_position(df)
            if paths
            else df.withColumn(ROW_POSITION, F.expr(NULL_POSITION))
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        backup: str,
        mode: _WriteMode,
        change_condition: str | None,
    ) -> DataFrame:
        """Write ``df``, using metrics observed in the same Spark job to detect a no-op write."""
        has_seq, last_seq = "seq" in table.types, 0
        if has_seq and mode == "replace" and self.includes_given(table):
            last_seq = self.spark.range(1).select(self.last_seq(table)).collect()[0][0]
        observed_df, observation = observe_metrics(
            df,
            is_idle=(
                f"count_if({change_condition}) = 0" if change_condition else "false"
            ),
            last_seq=f"greatest(max({'seq' if has_seq else 0}), {last_seq})",
        )

        def write_with_metrics(path: str) -> dict:
            observed_df.write.parquet(path, compression=_CODEC)
            return observation.get

        output_path = self._commit(table.name, write_with_metrics, backup, mode)
        return self.spark.read.schema(df.schema).parquet(output_path)

    def _commit(
        self,
        name: str,
        write_fn: Callable[[str], dict | None],
        backup: str,
        mode: _WriteMode,
    ) -> str:
        """Write a new directory with ``write_fn``, commit it to the journal and return its path.

        ``write_fn`` may return ``is_idle`` and ``last_seq`` metrics.
        """
        part = uuid.uuid4().hex + (CHANGES if mode == "amend" else "")
        metrics = write_fn(self._path(name, part)) or {}
        state = self._state(name)
        is_noop = metrics.get("is_idle")
        retained_parts = [] if mode == "replace" else state["parts"]
        new_backup = {backup: state["parts"]}
        if mode == "replace" and (
            _GIVEN in state["parts"] or "replaced_at" not in state
        ):
            state["replaced_at"] = time.time_ns() // 10**6
        state["parts"] = (
            retained_parts if is_noop and retained_parts else [*retained_parts, part]
        )
        state["backups"] = (
            new_backup | state["backups"] if is_noop else state["backups"] | new_backup
        )
        state["last_seq"] = max(state.get("last_seq", 0), metrics.get("last_seq", 0))
        self.journal(name).add(state)
        return self._path(name, part)

    def _record(
        self, name: str, previous_state: dict, parts: list[str], backup: str
    ) -> None:
        backups = {**previous_state["backups"], backup: previous_state["parts"]}
        self.journal(name).add({**previous_state, "parts": parts, "backups": backups})

    def _parts(self, name: str, backup: str | None) -> list[str]:
        state = self._state(name)
        if backup is None:
            return state["parts"]
        if backup not in state["backups"]:
            raise KeyError(
                f"{name} has no backup {backup!r}, only {sorted(state['backups'])}"
            )
        return state["backups"][backup]

    def _state(self, name: str) -> dict:
        state = self.journal(name).latest()
        if state is None:
            file_system, input_path = resolve_hadoop_path(
                self.spark, self._path(name, _GIVEN)
            )
            state = {
                "parts": [_GIVEN] if file_system.exists(input_path) else [],
                "backups": {},
            }
        return state

    def _path(self, name: str, part: str) -> str:
        if part == _GIVEN:
            return f"{self.data_dir}/{name}.parquet"
        return f"{self.work_dir}/{name}/{part}"


def conform_to_schema(
    df: DataFrame, table: Table, keep_others: bool = False
) -> DataFrame:
    """Cast and reorder columns to match the table schema, filling missing columns with nulls."""
    input_columns = df.columns
    cast_exprs = [
        f"CAST({column if column in input_columns else 'NULL'} AS {data_type}) AS {column}"
        for column, data_type in table.types.items()
    ]
    extra_columns = [
        column for column in input_columns if keep_others and column not in table.types
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
