"""Aggregate daily balances into overlapping rollups of account types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import period
from hearthbook.functions.money import total
from hearthbook.operators.calendar import total_from_each_day
from hearthbook.plans.balances.filled import filled_balances
from hearthbook.plans.balances.history import opening_amounts
from hearthbook.session import run_concurrently, materialise, tidy
from hearthbook.sources.accounts import PARENT, with_owner
from hearthbook.sources.sheets import Sheet
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_REF

# Balance types included in each rollup.
ROLLUPS = {
    "liquid": ("Savings", "Checking", "CC"),
    "hsa": ("HSA",),
    "retirement": ("Retirement",),
    "spendable": ("Checking", "CC"),
}

BALANCE_DETAIL = Sheet(
    "balance_detail",
    {
        "Account": PARENT,
        "Date": "bal_date",
        "Balance": "balance",
        "Account Type": "balance_type",
    },
    order={PARENT: F.asc, "bal_date": F.asc},
)

BALANCE_SUMMARIES = Sheet(
    "balance_summaries",
    {"Date": "bal_date", "Balance": "total_balance"},
    order={"bal_date": F.asc},
    tab="rollup_name",
)


@tidy
def balance_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = period.BALANCE_FILES_START,
    as_of: date = period.AS_OF,
) -> DataFrame:
    """Write forward-filled balances and their rollup totals as sheets."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    filled_df = filled_balances(spark, data_dir, warehouse.work_dir, start, as_of)
    return publish_balance_report(warehouse, filled_df)


def owner_balance_summaries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = period.START,
    as_of: date = period.AS_OF,
) -> DataFrame:
    """Save and return each owner's daily rollup totals of the opening balances from the feed.

    Parent account amounts are aggregated first, so only the totals are expanded to a date spine.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    keys = ["owner_name", "rollup_name"]
    amounts_df = materialise(
        explode_rollups(
            with_owner(
                opening_amounts(warehouse), warehouse.read(ACCOUNT_REF), "balance_type"
            )
        )
    )
    parent_counts_df = amounts_df.groupBy(*keys).agg(
        F.count_distinct(PARENT).alias("parent_count")
    )
    daily_df = amounts_df.groupBy(*keys, "bal_date").agg(
        total("amount").alias("total_balance")
    )
    summaries_df = daily_df.join(parent_counts_df, keys).transform(
        total_from_each_day,
        [*keys, "parent_count"],
        "bal_date",
        "total_balance",
        start,
        as_of,
    )
    return warehouse.save(
        "owner_balances",
        summaries_df.select(*keys, "bal_date", "total_balance", "parent_count"),
    )


def explode_rollups(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rollup_name`` that includes its ``balance_type``."""
    balance_type = F.col("balance_type")
    rollup_names = [
        F.when(balance_type.isin(*types), name) for name, types in ROLLUPS.items()
    ]
    return df.withColumn("rollup_name", F.explode(F.array(*rollup_names))).filter(
        "rollup_name IS NOT NULL"
    )


def compute_rollup_totals(filled_df: DataFrame) -> DataFrame:
    """Sum balances and count the accounts with a non-null balance, per rollup and day."""
    by_type_df = filled_df.groupBy("balance_type", "bal_date").agg(
        F.sum("balance").alias("balance"), F.count("balance").alias("accounts")
    )
    return (
        explode_rollups(by_type_df)
        .groupBy("rollup_name", "bal_date")
        .agg(
            total("balance").alias("total_balance"),
            F.sum("accounts").alias("account_count"),
        )
    )


def publish_balance_report(warehouse: Warehouse, filled_df: DataFrame) -> DataFrame:
    """Write ``balance_detail`` and one ``balance_summaries`` tab per rollup; return the totals."""

    def publish_summaries() -> DataFrame:
        totals_df = materialise(compute_rollup_totals(filled_df))
        BALANCE_SUMMARIES.publish(warehouse, totals_df)
        return totals_df

    return run_concurrently(
        warehouse.spark,
        publish_summaries,
        lambda: BALANCE_DETAIL.publish(warehouse, filled_df),
    )[0]
