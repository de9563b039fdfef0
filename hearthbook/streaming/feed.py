"""Streaming ingestion of bank feed responses."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.plans.ingest import feed as ingest
from hearthbook.session import materialise
from hearthbook.sources import feed
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.key_state import KeyState
from hearthbook.streaming.runner import follow, repartition_small_batch
from hearthbook.tables import (
    FEED_RESPONSES,
    FEED_SOURCES,
    FETCHED_BALANCES,
    FETCHED_TXNS,
    Table,
)

SOURCE_HEALTH = Table(
    "source_health",
    {
        "source_name": "STRING",
        "fetch_count": "BIGINT",
        "failed_count": "BIGINT",
        "last_good_at": "TIMESTAMP",
        "failure_streak": "BIGINT",
        "login_needed": "BOOLEAN",
        "fetch_id": "BIGINT",
    },
    key=("source_name",),
)


def stream_ingest_txns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate posted transactions; return all rows ingested from the feed."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    key_state = KeyState(warehouse, FETCHED_TXNS)

    def merge_batch(responses_df: DataFrame) -> None:
        enabled_df = feed.filter_enabled_responses(
            repartition_small_batch(responses_df), warehouse.read(FEED_SOURCES)
        )
        ingest.store_transactions(
            warehouse,
            materialise(feed.parse_transaction_items(enabled_df)),
            key_state.unseen,
        )

    txns_filter = f"feed_kind = '{feed.TRANSACTIONS}'"
    with closing(key_state):
        follow(
            warehouse,
            "feed_txns",
            FEED_RESPONSES,
            merge_batch,
            files_per_batch,
            poll_every,
            txns_filter,
        )
    ingested_df = warehouse.read(FETCHED_TXNS).filter("fetch_id IS NOT NULL")
    return ingested_df.select(
        "txn_id",
        "account_id",
        "txn_date",
        "txn_name",
        "txn_amount",
        "create_dt",
        "fetch_id",
    )


def stream_balance_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest the first balance snapshot per account and day, and return the full table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    key_state = KeyState(warehouse, FETCHED_BALANCES)

    def merge_batch(responses_df: DataFrame) -> None:
        enabled_df = feed.filter_enabled_responses(
            repartition_small_batch(responses_df), warehouse.read(FEED_SOURCES)
        )
        ingest.store_balances(
            warehouse,
            materialise(feed.parse_account_entries(enabled_df)),
            key_state.unseen,
        )

    accounts_filter = f"feed_kind = '{feed.ACCOUNTS}'"
    with closing(key_state):
        follow(
            warehouse,
            "feed_balances",
            FEED_RESPONSES,
            merge_batch,
            files_per_batch,
            poll_every,
            accounts_filter,
        )
    balance_columns = ["bal_current", "bal_available", "bal_limit", "bal_currency_code"]
    return warehouse.read(FETCHED_BALANCES).select(
        *FETCHED_BALANCES.key, *balance_columns, "fetch_id"
    )


def stream_source_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Update and return each source's failure count, consecutive failures and login status."""
    warehouse = Warehouse(spark, data_dir, work_dir)

    def merge_batch(responses_df: DataFrame) -> None:
        warehouse.replace(
            SOURCE_HEALTH,
            update_source_health(
                warehouse.read(SOURCE_HEALTH), repartition_small_batch(responses_df)
            ),
        )

    follow(
        warehouse,
        "source_health",
        FEED_RESPONSES,
        merge_batch,
        files_per_batch,
        poll_every,
    )
    return warehouse.read(SOURCE_HEALTH).drop("fetch_id")


def update_source_health(health_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Incrementally aggregate new fetches into the source health table.

    Each status row summarises a source's fetches up to its ``fetch_id`` high-water mark. Fetches at
    or below that mark have already been counted and are skipped. Each new fetch is converted to a
    status row and then aggregated with the existing one.
    """
    fetches_df = (
        feed.parse_responses(responses_df)
        .groupBy("source_name", "fetch_id")
        .agg(
            F.expr("bool_or(failed) AS failed"),
            F.expr("max(fetched_at) AS fetched_at"),
            F.expr(
                f"bool_or(error_code <=> '{feed.LOGIN_REQUIRED}') AS asks_for_login"
            ),
        )
    )
    high_water_marks_df = health_df.selectExpr(
        "source_name", "fetch_id AS counted_through"
    )
    new_status_df = (
        lookup_join(fetches_df, high_water_marks_df, "source_name", "left")
        .filter("counted_through IS NULL OR fetch_id > counted_through")
        .selectExpr(
            "source_name",
            "1L AS fetch_count",
            "bigint(failed) AS failed_count",
            "if(failed, NULL, fetched_at) AS last_good_at",
            "bigint(failed) AS failure_streak",
            "failed AND asks_for_login AS login_needed",
            "fetch_id",
        )
    )
    combined_status_df = materialise(health_df.unionByName(new_status_df))
    last_success_df = (
        combined_status_df.filter("last_good_at IS NOT NULL")
        .groupBy("source_name")
        .agg(F.expr("max(fetch_id) AS last_good"))
    )
    since_last_success = "FILTER (WHERE last_good IS NULL OR fetch_id >= last_good)"
    return (
        lookup_join(combined_status_df, last_success_df, "source_name", "left")
        .groupBy("source_name")
        .agg(
            F.expr("sum(fetch_count) AS fetch_count"),
            F.expr("sum(failed_count) AS failed_count"),
            F.expr(f"max(last_good_at) {since_last_success} AS last_good_at"),
            F.expr(f"sum(failure_streak) {since_last_success} AS failure_streak"),
            F.expr(f"bool_or(login_needed) {since_last_success} AS login_needed"),
            F.expr("max(fetch_id) AS fetch_id"),
        )
    )
