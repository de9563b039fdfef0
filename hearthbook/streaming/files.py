"""Streaming ingestion of user-provided data: spreadsheet pulls and statement files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthbook.plans.ledger.corrections import newest_edits
from hearthbook.plans.review.pull import store_edits
from hearthbook.plans.statements.layouts import statement_records
from hearthbook.plans.statements.lines import LINE_COLUMNS, store_records
from hearthbook.session import materialise
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import follow, repartition_small_batch
from hearthbook.tables import DROP_FILES, PULLED_EDITS, REVIEW_ROWS, STATEMENT_TXNS


def stream_edits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert the latest correction per ID from spreadsheet pulls and return all corrections."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    follow(
        warehouse,
        "edits",
        REVIEW_ROWS,
        partial(store_edits, warehouse),
        files_per_batch,
        poll_every,
    )
    edits_df = warehouse.read(PULLED_EDITS)
    return (
        newest_edits(edits_df) if warehouse.includes_given(PULLED_EDITS) else edits_df
    ).drop("seq")


def stream_statement_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest incoming statement files, deduplicate their lines and return the full table."""
    warehouse = Warehouse(spark, data_dir, work_dir)

    def merge_batch(batch_df: DataFrame) -> None:
        store_records(
            warehouse,
            materialise(statement_records(repartition_small_batch(batch_df))),
            run_date=None,
        )

    follow(
        warehouse, "statements", DROP_FILES, merge_batch, files_per_batch, poll_every
    )
    return warehouse.read(STATEMENT_TXNS).select(*LINE_COLUMNS, "file_id")
