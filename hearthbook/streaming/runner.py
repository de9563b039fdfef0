"""Stream a table's new rows through a micro-batch merge function."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from hearthbook.session import own_scratch
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import Table

# How often a long-running stream polls the work directory for writes from other jobs.
_WORK_FOLDER_SECONDS = 10


def follow(
    books: Warehouse,
    name: str,
    table: Table,
    merge: Callable[[DataFrame], object],
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    condition: str = "true",
) -> None:
    """Pass new rows that match ``condition`` to ``merge``, one micro-batch at a time.

    Rows come from files in the data directory or from other jobs' writes to the work directory.
    Both sources resume from the progress saved under ``name``. If the table has been rewritten, its
    current contents are reprocessed in full and the superseded files are skipped.
    """
    merge_lock = Lock()

    def process_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        with merge_lock, own_scratch(books.spark):
            merge(batch_df)

    def process_new_commits() -> None:
        progress = ConsumerProgress(books, f"streams/{name}", table, with_given=False)
        if progress.new_folders:
            process_batch(progress.new_rows().filter(condition))
            progress.mark_taken()

    if not books.includes_given(table):
        process_new_commits()
    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    query = (
        books.read_stream(table, files_per_batch)
        .filter(condition)
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{books.work_dir}/streams/{name}")
    )
    try:
        while not query.awaitTermination(_WORK_FOLDER_SECONDS):
            # Input files predate the rows appended in the work directory, so process them first.
            if (
                poll_every
                and query.lastProgress
                and not query.status["isDataAvailable"]
            ):
                process_new_commits()
    finally:
        query.stop()
    process_new_commits()


def repartition_small_batch(
    batch_df: DataFrame, filtered_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small batch, or its ``filtered_df`` subset, so parsing uses every core.

    Large batches are not shuffled.
    """
    df = batch_df if filtered_df is None else filtered_df
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if batch_df.rdd.getNumPartitions() <= 2 * num_cores
        else df
    )
