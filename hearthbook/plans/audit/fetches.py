"""Detect failed or incomplete fetches, and archive transactions the bank no longer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key
from hearthbook.session import materialise, repartition_small_scan, tidy
from hearthbook.sources import feed
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import FEED_RESPONSES, RAW_TXNS

_FETCH_DATE_COLUMNS = ["window_start", "window_end", "fetched_on"]
_PAGE_COLUMNS = ["page_no", "failed", "announced", *_FETCH_DATE_COLUMNS]


@tidy
def classify_feed_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and return each failed response's error class and whether its source has recovered."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.save(
        "feed_errors",
        classify_errors(repartition_small_scan(warehouse.read(FEED_RESPONSES))),
    )


def fetch_completeness(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check each fetch's distinct transaction count against the total reported by the feed."""
    responses = repartition_small_scan(
        Warehouse(spark, data_dir, work_dir).read(FEED_RESPONSES)
    )
    return summarise_fetches(feed.parse_transaction_items(responses)).drop(
        *_FETCH_DATE_COLUMNS
    )


@tidy
def archive_removed_txns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Soft-delete and return the stored transactions that the bank no longer reports."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    txns = warehouse.read(RAW_TXNS)
    items = feed.parse_transaction_items(
        repartition_small_scan(warehouse.read(FEED_RESPONSES))
    )
    removed = materialise(find_withdrawn_transactions(txns, items))
    updates = removed.selectExpr("seq", "archive_dt", "false AS is_current")
    warehouse.amend(RAW_TXNS, updates, "before_archive")
    return removed


def classify_errors(responses: DataFrame) -> DataFrame:
    """Classify failed responses. A source has recovered if any later fetch had no failures."""
    statuses = materialise(
        feed.parse_responses(responses).select(
            *FEED_RESPONSES.key, "source_name", "error_code", "failed"
        )
    )
    last_success = (
        statuses.groupBy("source_name", "fetch_id")
        .agg(F.expr("bool_or(failed) AS failed"))
        .filter("NOT failed")
        .groupBy("source_name")
        .agg(F.expr("max(fetch_id) AS last_good"))
    )
    failures = statuses.filter("failed").distinct()
    return lookup_join(failures, last_success, "source_name", "left").selectExpr(
        *FEED_RESPONSES.key,
        "source_name",
        "error_code",
        f"""CASE WHEN error_code IS NULL THEN 'unreadable'
                 WHEN error_code = '{feed.NO_ACCOUNTS}' THEN 'no_accounts'
                 WHEN error_code = '{feed.LOGIN_REQUIRED}' THEN 'login_needed'
                 ELSE 'unknown' END AS error_class""",
        "(last_good > fetch_id) IS TRUE AS recovered",
    )


def summarise_fetches(items: DataFrame) -> DataFrame:
    """Count pages, items and ids per fetch, taking the window and date from its first page."""
    is_first_in_page = "coalesce(position, 0) = 0"
    return (
        items.select("fetch_id", *_PAGE_COLUMNS, "position", "txn_id")
        .distinct()
        .groupBy("fetch_id")
        .agg(
            F.expr(f"count_if({is_first_in_page}) AS page_count"),
            F.expr("count_if(failed) AS failed_pages"),
            F.expr("max(if(failed, NULL, announced)) AS announced"),
            F.expr("count(position) AS item_count"),
            F.expr("count(DISTINCT txn_id) AS distinct_ids"),
            F.expr("min_by(window_start, page_no) AS window_start"),
            F.expr("min_by(window_end, page_no) AS window_end"),
            F.expr("min_by(fetched_on, page_no) AS fetched_on"),
        )
        .selectExpr(
            "*",
            "(failed_pages = 0 AND distinct_ids >= announced) IS TRUE AS is_complete",
        )
    )


def find_withdrawn_transactions(txns: DataFrame, items: DataFrame) -> DataFrame:
    """Return current rows expected in, but missing from, their account's latest complete fetch."""
    items = materialise(
        items.select("fetch_id", *_PAGE_COLUMNS, "position", "txn_id", "account_id")
    )
    complete_fetches = summarise_fetches(items).filter("is_complete")
    account_fetches = lookup_join(
        items.select("fetch_id", "account_id").distinct(), complete_fetches, "fetch_id"
    )
    latest_fetches = first_per_key(
        account_fetches, ["account_id"], [F.desc("fetch_id")]
    )
    expected = lookup_join(
        txns.filter("is_current"), latest_fetches, "account_id"
    ).filter("txn_date BETWEEN window_start AND window_end AND create_dt < fetched_on")
    fetched_ids = items.select("fetch_id", "txn_id").distinct()
    return lookup_join(
        expected, fetched_ids, ["fetch_id", "txn_id"], "left_anti"
    ).selectExpr(
        "seq",
        "txn_id",
        "account_id",
        "txn_date",
        "txn_amount",
        "fetch_id",
        "fetched_on AS archive_dt",
        "false AS is_current",
    )
