"""Inputs to the balance history, and a check for incomplete anchor balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key
from hearthbook.plans.balances.history import net_by_day, parent_totals
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, LEDGER, RAW_BALANCES


def parent_balances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the total reported balance and snapshot count per parent account and snapshot date."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return parent_totals(warehouse.read(RAW_BALANCES), warehouse.read(ACCOUNT_INFO))


def daily_net(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the net ledger amount per parent account and transaction date."""
    daily_totals = net_by_day(Warehouse(spark, data_dir, work_dir).read(LEDGER))
    return daily_totals.filter("bal_date IS NOT NULL").toDF(
        PARENT, "txn_date", "net_amount"
    )


def anchor_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return accounts missing from their parent's latest anchor, with their last known balance.

    An anchor is the sum of one day's snapshots, so an account with no balance on that day offsets
    its parent's entire balance history.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    snapshots = warehouse.read(RAW_BALANCES)
    accounts = warehouse.read(ACCOUNT_INFO)
    latest_dates = snapshots.groupBy("account_id").agg(
        F.expr("max(bal_date) AS last_day")
    )
    anchor_dates = (
        latest_dates.join(accounts, "account_id")
        .groupBy(PARENT)
        .agg(F.expr("max(last_day) AS anchor_date"))
    )
    latest_balances = first_per_key(
        snapshots.filter("bal_current IS NOT NULL"),
        ["account_id"],
        [F.desc("bal_date")],
    ).selectExpr(
        "account_id", "bal_date AS last_known_on", "bal_current AS last_known_balance"
    )
    return (
        lookup_join(
            accounts.join(latest_balances, "account_id", "left"), anchor_dates, PARENT
        )
        .filter("NOT last_known_on <=> anchor_date")
        .select(
            "account_id", PARENT, "anchor_date", "last_known_on", "last_known_balance"
        )
    )
