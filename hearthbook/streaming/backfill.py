"""Backfill a large backlog of fetches in weekly batches, in the order a stream would use."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.parsing import utc_date
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import union_all
from hearthbook.plans.ingest import feed as ingest
from hearthbook.session import (
    run_concurrently,
    materialise,
    new_scratch_path,
    repartition_small_scan,
    tidy,
)
from hearthbook.sources import feed
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.key_state import KeyState
from hearthbook.tables import (
    FEED_RESPONSES,
    FEED_SOURCES,
    FETCHED_BALANCES,
    FETCHED_TXNS,
    Table,
)


@tidy
def backfill_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill feed transactions and balances by week and return weekly ingestion counts.

    Each fetch is assigned to the UTC week (starting Monday) of its last response. Each batch
    processes only that week's data and commits separately, so an interruption loses at most one
    batch of work. The feed streams resume from the key state built by the backfill.

    For each ``table_name`` and ``week``, ``offered`` counts distinct incoming keys and ``added``
    counts the stored rows from that week. The difference is the number of keys already stored.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    responses_df = warehouse.read(FEED_RESPONSES)
    sources_df = warehouse.read(FEED_SOURCES)
    week_col = F.trunc(utc_date(F.max("fetched_at")), "week").alias("week")
    fetch_weeks_df = materialise(responses_df.groupBy("fetch_id").agg(week_col))
    backlog_df = lookup_join(
        feed.filter_enabled_responses(repartition_small_scan(responses_df), sources_df),
        fetch_weeks_df,
        "fetch_id",
    )

    def backfill_transactions() -> DataFrame:
        items_df = feed.parse_transaction_items(backlog_df)
        items_df = _store_by_week(
            warehouse, FETCHED_TXNS, items_df, ingest.store_transactions
        )
        return _build_weekly_report(
            warehouse,
            FETCHED_TXNS,
            ingest.usable_items(items_df).filter("NOT pending"),
            fetch_weeks_df,
        )

    def backfill_balances() -> DataFrame:
        entries_df = feed.parse_account_entries(backlog_df)
        entries_df = _store_by_week(
            warehouse, FETCHED_BALANCES, entries_df, ingest.store_balances
        )
        ingest.quarantine_accounts(warehouse, entries_df)
        return _build_weekly_report(
            warehouse, FETCHED_BALANCES, ingest.snapshots(entries_df), fetch_weeks_df
        )

    return union_all(run_concurrently(spark, backfill_transactions, backfill_balances))


def _store_by_week(
    warehouse: Warehouse,
    table: Table,
    entries_df: DataFrame,
    store_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Store entries one week at a time, in order, and return all parsed entries.

    Entries are first staged as Parquet partitioned by week, so they are parsed only once.
    """
    staging_path = new_scratch_path(warehouse.spark)
    entries_df.write.partitionBy("week").parquet(staging_path)
    staged_df = warehouse.spark.read.schema(entries_df.schema).parquet(staging_path)
    with closing(KeyState(warehouse, table)) as key_state:
        for (week_start,) in sorted(staged_df.select("week").distinct().collect()):
            store_fn(
                warehouse,
                staged_df.filter(F.col("week") == week_start),
                key_state.unseen,
            )
    return staged_df


def _build_weekly_report(
    warehouse: Warehouse,
    table: Table,
    incoming_df: DataFrame,
    fetch_weeks_df: DataFrame,
) -> DataFrame:
    stored_counts_df = (
        warehouse.read(table).groupBy("fetch_id").agg(F.count("*").alias("added"))
    )
    incoming_keys_df = (
        incoming_df.select("week", *table.key)
        .distinct()
        .selectExpr("week", "1L AS offered")
    )
    return (
        union_all(
            [
                incoming_keys_df,
                lookup_join(stored_counts_df, fetch_weeks_df, "fetch_id"),
            ]
        )
        .groupBy("week")
        .agg(
            F.expr("count(offered) AS offered"),
            F.expr("coalesce(sum(added), 0) AS added"),
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )
