"""Track a table's keys in Spark's state store to deduplicate streaming inserts.

Joining against the table scans every stored key for each batch, regardless of batch size. This
module instead does one lookup per incoming key in the state of a streaming aggregation. There is
no watermark, so keys are never evicted and late rows are never dropped.

A key is marked as stored only when it is read from the table, never as a side effect of a lookup.
The state therefore cannot get ahead of the table after a failure, and includes other jobs' inserts.
"""

from __future__ import annotations

import uuid
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.session import (
    resolve_hadoop_path,
    materialise_with_count,
    new_scratch_path,
    get_parallelism,
)
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.stored_keys import filter_new_keys
from hearthbook.sources.warehouse import Warehouse, conform_to_schema
from hearthbook.tables import Table

# Keep state on executor disks and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_TRIGGER_INTERVAL = "500 milliseconds"

# Every state store commits on every batch, so use more stores than cores only when each would hold
# at least this many keys.
_KEYS_PER_STORE = 5_000_000

# PySpark initialises its callback server on first use, and that initialisation is not thread-safe.
_STARTUP_LOCK = Lock()


class KeyState:
    """Stateful lookup of keys missing from ``table``. State stays loaded until :meth:`close`.

    The checkpoint is stored in the work directory, so a later run or another executor can resume
    from it. If the table is rewritten, for example by a cleanup, the state is rebuilt. The number
    of state stores then scales with the table size, up to ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._books = warehouse
        self._keys = table.only(*table.key)
        self._query: StreamingQuery | None = None
        self._answers = ""
        self._is_worth_building = not warehouse.is_trial

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table. ``df`` must have one row per key.

        Only table directories added since the last call are read. A dry run may have just one
        batch, so its first batch is joined against the table instead of building the state.
        """
        warehouse, key_table = self._books, self._keys
        if not self._is_worth_building:
            self._is_worth_building = True
            return filter_new_keys(warehouse, key_table, df)
        df, row_count = materialise_with_count(df)
        if not row_count:
            return df
        progress = ConsumerProgress(warehouse, f"key_state/{key_table.name}", key_table)
        if progress.starts_over:
            self.close()
        state_id = uuid.uuid4().hex if progress.starts_over else progress.notes["state"]
        state_dir = f"{warehouse.work_dir}/key_state/{key_table.name}/{state_id}"
        if self._query is None:
            self._start(
                state_dir, progress.new_rows().count() if progress.starts_over else 0
            )
        self._answers = self._made(new_scratch_path(warehouse.spark))
        self._sightings(progress.new_rows(), df).write.parquet(
            f"{state_dir}/sightings", "append"
        )
        missing_keys_df = self._missing_keys()
        progress.mark_taken(state=state_id)
        return df.join(missing_keys_df, list(key_table.key), "left_semi")

    def close(self) -> None:
        """Stop the streaming query. A later call to :meth:`unseen` restarts it."""
        if self._query is not None:
            self._query.stop()
            self._query = None

    def _sightings(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Combine stored and incoming keys into one row per key with an ``is_stored`` flag.

        Deduplicating here makes lookup results independent of how files are split into batches.
        """
        incoming_df = conform_to_schema(incoming_df, self._keys).withColumn(
            "is_stored", F.lit(False)
        )
        combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
            incoming_df
        )
        return combined_df.groupBy(*self._keys.key).agg(
            F.expr("bool_or(is_stored) AS is_stored")
        )

    def _start(self, state_dir: str, key_count: int) -> None:
        """Start the streaming aggregation. An existing checkpoint keeps its partition count."""
        spark = self._books.spark
        num_stores = max(
            spark.sparkContext.defaultParallelism, key_count // _KEYS_PER_STORE
        )
        state_session = spark.newSession()
        state_session.conf.set(
            "spark.sql.shuffle.partitions", min(num_stores, get_parallelism(spark))
        )
        for name, value in _STATE_SETTINGS.items():
            state_session.conf.set(name, spark.conf.get(name, None) or value)
        self._answers = self._made(new_scratch_path(spark))

        def write_missing_keys(updates_df: DataFrame, _batch_id: int) -> None:
            updates_df.filter("NOT is_stored").write.parquet(self._answers, "append")

        # The count changes each time a key appears, so update mode emits every looked-up key.
        state_df = (
            state_session.readStream.schema(self._keys.plus(is_stored="BOOLEAN").ddl)
            .parquet(self._made(f"{state_dir}/sightings"))
            .groupBy(*self._keys.key)
            .agg(
                F.expr("bool_or(is_stored) AS is_stored"),
                F.expr("count(*) AS sightings"),
            )
        )
        stream_writer = state_df.writeStream.outputMode("update").trigger(
            processingTime=_TRIGGER_INTERVAL
        )
        with _STARTUP_LOCK:
            foreach_batch_writer = stream_writer.foreachBatch(write_missing_keys)
        self._query = foreach_batch_writer.start(
            checkpointLocation=f"{state_dir}/checkpoint"
        )
        # Drain lookups left by an interrupted run and discard the results, which may be stale.
        self._missing_keys()

    def _missing_keys(self) -> DataFrame:
        """Wait for the query to process all pending input and return the keys not yet stored."""
        spark = self._books.spark
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise RuntimeError(
                f"The key state of {self._keys.name} was stopped during a batch"
            )
        return spark.read.schema(self._keys.ddl).parquet(self._answers)

    def _made(self, directory: str) -> str:
        file_system, path = resolve_hadoop_path(self._books.spark, directory)
        file_system.mkdirs(path)
        return directory
