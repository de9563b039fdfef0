"""Maintain a bucketed index of a table's keys that can be joined without shuffling it.

Every load checks which incoming ids are new. Checking against the table itself would shuffle all
historical ids each time. With the index, each key is shuffled once, into its bucket, and later
joins shuffle only the incoming side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hearthbook.operators.joins import is_broadcastable
from hearthbook.operators.keyed import filter_by_incoming_keys, unseen
from hearthbook.session import resolve_hadoop_path, get_parallelism
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import Table


def filter_new_keys(
    books: Warehouse, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Return incoming rows whose key is not in ``table``. The input must have one row per key."""
    existing_keys = load_key_index(books, table)
    # Pre-filtering the stored keys by a batch that is not broadcast would shuffle both sides twice.
    if books.is_trial and is_broadcastable(incoming_df.select(*table.key)):
        existing_keys = filter_by_incoming_keys(existing_keys, incoming_df, table.key)
    return unseen(incoming_df, existing_keys, table.key)


def load_key_index(
    books: Warehouse, table: Table, backup: str | None = None
) -> DataFrame:
    """Return a table's keys, possibly with duplicates, bucketed for joins on exactly those columns.

    Keys added since the last call are appended to the index first. After a removal the index is
    rebuilt, with the current ``spark.sql.shuffle.partitions`` as its bucket count. A trial run
    reads the table directly, as there are no later runs to amortise the index; so does a call for
    a ``backup`` that differs from the current table.
    """
    keys = table.only(*table.key)
    is_stale_backup = backup is not None and books.differs_from(table, backup)
    if books.is_trial or is_stale_backup or not books.folders(table.name):
        return books.read(keys, backup)
    progress = ConsumerProgress(books, f"keys/{table.name}", keys)
    layout = progress.notes
    if progress.starts_over:
        layout = {"folder": uuid.uuid4().hex, "buckets": get_parallelism(books.spark)}
    with _temporary_bucketed_table(books, keys, **layout) as table_name:
        if progress.is_due():
            with progress.taking(**layout):
                partitioned_keys = progress.new_rows().repartition(
                    layout["buckets"], *table.key
                )
                partitioned_keys.distinct().write.insertInto(table_name)
        return books.spark.table(table_name)


@contextmanager
def _temporary_bucketed_table(
    books: Warehouse, keys: Table, folder: str, buckets: int
) -> Iterator[str]:
    """Temporarily register ``folder`` as a table, since Spark only buckets catalog tables.

    The table is external, so its files and any DataFrames read from it stay valid after the drop.
    """
    spark = books.spark
    table_name = f"hearthbook_{uuid.uuid4().hex}"
    columns = ", ".join(keys.key)
    file_system, path = resolve_hadoop_path(
        spark, f"{books.work_dir}/keys/{keys.name}/{folder}"
    )
    location = (
        file_system.makeQualified(path)
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({keys.ddl}) USING parquet CLUSTERED BY ({columns}) "
        f"SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
