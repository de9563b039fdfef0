"""Account-level reports built from the feed's balance snapshots.

An account has at most one snapshot per day, and its transactions are aggregated by day before being
combined with the snapshots, so each account's window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio, total
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import deduplicate_by_txn_id, union_all
from hearthbook.operators.ordered import running_total
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, LEDGER, RAW_BALANCES, RAW_TXNS, TOTAL_TYPE

_ACCOUNT_DATE_WINDOW = "PARTITION BY account_id ORDER BY bal_date"


def balance_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the balance change between consecutive snapshots against transaction totals."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    daily_totals = (
        deduplicate_by_txn_id(warehouse.read(RAW_TXNS))
        .filter("account_id IS NOT NULL AND txn_date IS NOT NULL")
        .groupBy("account_id", F.col("txn_date").alias("bal_date"))
        .agg(F.expr("count(*) AS txns"), total("txn_amount").alias("spent"))
    )
    return (
        union_all([_read_snapshots_with_account_type(warehouse), daily_totals])
        .selectExpr(
            "account_id",
            "account_type",
            "bal_date",
            "bal_current",
            f"coalesce(sum(txns) OVER ({_ACCOUNT_DATE_WINDOW}), 0) AS txns_so_far",
            f"coalesce(sum(spent) OVER ({_ACCOUNT_DATE_WINDOW}), 0) AS spent_so_far",
        )
        .filter("bal_current IS NOT NULL")
        .selectExpr(
            "account_id",
            "bal_date",
            f"lag(bal_date) OVER ({_ACCOUNT_DATE_WINDOW}) AS prev_date",
            f"txns_so_far - lag(txns_so_far) OVER ({_ACCOUNT_DATE_WINDOW}) AS txn_count",
            f"CAST(bal_current - lag(bal_current) OVER ({_ACCOUNT_DATE_WINDOW}) AS {TOTAL_TYPE}) AS balance_change",
            f"CAST(spent_so_far - lag(spent_so_far) OVER ({_ACCOUNT_DATE_WINDOW}) AS {TOTAL_TYPE}) AS spent",
            "account_type",
        )
        .filter("prev_date IS NOT NULL")
        .withColumn(
            "expected_change", F.expr("if(account_type = 'credit', spent, -spent)")
        )
        .withColumn(
            "unexplained",
            F.expr(f"CAST(balance_change - expected_change AS {TOTAL_TYPE})"),
        )
        .drop("spent", "account_type")
    )


def txn_balance_asof(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each dated ledger row with its account's running total and as-of balance.

    The as-of balance comes from the latest snapshot strictly before the transaction date.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    txn_columns = ["seq", "txn_id", "account_id", "txn_date", "txn_amount"]
    txns = warehouse.read(LEDGER).filter("txn_date IS NOT NULL").select(*txn_columns)
    shifted_snapshots = _read_snapshots(warehouse).selectExpr(
        "account_id", "bal_date + 1 AS txn_date", "(bal_date, bal_current) AS snapshot"
    )
    asof_balances = (
        union_all([txns.select("account_id", "txn_date").distinct(), shifted_snapshots])
        .selectExpr(
            "*",
            "max(snapshot) OVER (PARTITION BY account_id ORDER BY txn_date) AS known",
        )
        .filter("snapshot IS NULL")
        .select("account_id", "txn_date", "known.*")
    )
    running_totals = running_total(
        txns, ["account_id"], ["txn_date", "seq"], "txn_amount", "so_far"
    )
    return lookup_join(
        running_totals, asof_balances, ["account_id", "txn_date"], "left"
    ).selectExpr(
        *txn_columns,
        "bal_date",
        "bal_current",
        f"CAST(so_far AS {TOTAL_TYPE}) AS running_total",
    )


def credit_utilisation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return peak and closing credit utilisation per credit account and month."""
    return (
        _read_snapshots_with_account_type(Warehouse(spark, data_dir, work_dir))
        .filter("account_type = 'credit' AND bal_limit > 0")
        .withColumn("utilisation", safe_ratio("bal_current", "bal_limit"))
        .groupBy("account_id", F.trunc("bal_date", "month").alias("bal_month"))
        .agg(
            F.expr("count(*) AS snapshot_count"),
            F.expr("max(utilisation) AS peak_utilisation"),
            F.expr("max_by(utilisation, bal_date) AS closing_utilisation"),
            F.expr("max_by(bal_current, bal_date) AS closing_balance"),
        )
    )


def overdraft_spells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find runs of consecutive negative snapshots per deposit account, with their recovery date."""
    return (
        _read_snapshots_with_account_type(Warehouse(spark, data_dir, work_dir))
        .filter("account_type = 'depository'")
        .selectExpr(
            "*",
            f"count_if(bal_current >= 0) OVER ({_ACCOUNT_DATE_WINDOW}) AS spell",
            f"lead(bal_date) OVER ({_ACCOUNT_DATE_WINDOW}) AS next_date",
        )
        .filter("bal_current < 0")
        .groupBy("account_id", "spell")
        .agg(
            F.expr("min(bal_date) AS first_date"),
            F.expr("max(bal_date) AS last_date"),
            F.expr("count(*) AS snapshot_count"),
            F.expr("min(bal_current) AS lowest_balance"),
            F.expr("max_by(next_date, bal_date) AS recovered_on"),
        )
        .drop("spell")
    )


def _read_snapshots(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW_BALANCES).filter("bal_current IS NOT NULL")


def _read_snapshots_with_account_type(warehouse: Warehouse) -> DataFrame:
    account_types = warehouse.read(ACCOUNT_INFO).select("account_id", "account_type")
    return _read_snapshots(warehouse).join(account_types, "account_id")
