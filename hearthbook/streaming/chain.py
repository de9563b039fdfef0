"""End-to-end streaming pipeline from the bank feed to the categorised ledger and daily totals."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import period
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.operators.keyed import last_seq
from hearthbook.plans.cleanup.adopt import adopt_cleaned_tables
from hearthbook.plans.cleanup.rules import purge_accounts_like
from hearthbook.plans.cycles.stages import Run
from hearthbook.plans.ingest import feed as ingest
from hearthbook.session import run_concurrently, materialise, tidy
from hearthbook.sources import feed
from hearthbook.sources.accounts import MANUAL_ACCOUNT_MARKER
from hearthbook.sources.backlog import Backlog, received_by
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.warehouse import Warehouse, make_backup_label
from hearthbook.streaming import transactions
from hearthbook.streaming.runner import follow, repartition_small_batch
from hearthbook.tables import FEED_RESPONSES, FEED_SOURCES, LEDGER

_NAME = "feed_to_ledger"


@tidy
def stream_feed_to_ledger(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest, categorise and aggregate incoming fetches; return new ledger rows with ``day_net``.

    The first batch also processes previously stored transactions. Transactions with an unknown
    account are deferred until a fetch provides that account.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    is_streamed_row = transactions.build_streamed_rows_filter(warehouse)
    _process_fetches(warehouse, files_per_batch, poll_every)
    return _with_day_net(warehouse, warehouse.read(LEDGER).filter(is_streamed_row))


@tidy
def stream_across_cleanup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cleanup_after: date = period.CLEANUP_DAY,
    pattern: str = MANUAL_ACCOUNT_MARKER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream to a cutoff date, purge and clean the tables, then resume; return the full ledger.

    ``after_cleanup`` flags rows inserted after the cleanup. Deleted transactions are removed from
    the daily totals and reappear only if a later fetch redelivers them. An ID deleted only from the
    ledger is reinserted with a new category prediction. Cleanup runs once per ``cleanup_after``
    date, so later calls only resume streaming.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse_dirs = (data_dir, warehouse.work_dir)
    backup_label = make_backup_label("after_cleanup", cleanup_after)
    run = Run(warehouse, f"across_cleanup/{cleanup_after}")
    run.stage(
        "stream",
        partial(_process_fetches, warehouse, files_per_batch, through=cleanup_after),
    )
    run.stage("purge", partial(purge_accounts_like, spark, *warehouse_dirs, pattern))
    run.stage("clean", partial(adopt_cleaned_tables, spark, *warehouse_dirs))
    warehouse.back_up_once(LEDGER, backup_label)
    _process_fetches(warehouse, files_per_batch)
    is_after_cleanup = F.col("seq") > last_seq(warehouse.read(LEDGER, backup_label))
    return _with_day_net(
        warehouse, warehouse.read(LEDGER).withColumn("after_cleanup", is_after_cleanup)
    )


def _process_fetches(
    books: Warehouse,
    files_per_batch: int | None,
    poll_every: str | None = None,
    through: date | None = None,
) -> None:
    """Process each fetch once. If ``through`` is set, skip fetches not complete by that date."""

    def get_downstream_progress() -> ConsumerProgress:
        return ConsumerProgress(books, _NAME, transactions.INCOMING_TXNS)

    def update_downstream_tables() -> None:
        # Both steps are idempotent, so progress need not be committed atomically with their writes.
        progress = get_downstream_progress()
        run_concurrently(
            books.spark,
            lambda: transactions.categorise(books, progress.new_rows()),
            lambda: transactions.add_to_totals(books, progress.new_rows()),
        )
        progress.mark_taken()

    def merge_batch(batch_df: DataFrame) -> None:
        responses_df = (
            received_by(batch_df, "fetch_id", "fetched_at", through)
            if through
            else batch_df
        )
        backlog = Backlog(
            books, "streamed_fetches", responses_df, "fetch_id", "feed_kind", "page_no"
        )
        enabled_df = repartition_small_batch(
            batch_df,
            feed.filter_enabled_responses(backlog.rows, books.read(FEED_SOURCES)),
        )
        account_entries_df = materialise(feed.parse_account_entries(enabled_df))
        run_concurrently(
            books.spark,
            lambda: ingest.store_accounts(books, account_entries_df),
            lambda: ingest.quarantine_accounts(books, account_entries_df),
            lambda: ingest.store_transactions(
                books, materialise(feed.parse_transaction_items(enabled_df))
            ),
        )
        backlog.mark_loaded()
        update_downstream_tables()

    # A stream with a cutoff skips some fetches in the files it reads, so it needs its own checkpoint.
    stream_name = f"{_NAME}_through_{through}" if through else _NAME
    follow(books, stream_name, FEED_RESPONSES, merge_batch, files_per_batch, poll_every)
    if (
        get_downstream_progress().is_due()
        or transactions.get_pending_ledger_removals(books).is_due()
    ):
        update_downstream_tables()


def _with_day_net(books: Warehouse, ledger_df: DataFrame) -> DataFrame:
    txns_df = ledger_df.drop("seq")
    join_keys = transactions.DAILY_NET.key
    daily_net_df = books.read(transactions.DAILY_NET).selectExpr(
        *join_keys, "net_amount AS day_net"
    )
    return salted_lookup_join(
        txns_df, daily_net_df, join_keys, "left", ["txn_id"]
    ).select(*txns_df.columns, "day_net")
