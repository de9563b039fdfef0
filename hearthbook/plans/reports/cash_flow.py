"""Income, spending and internal transfer reports per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio, total
from hearthbook.operators.joins import join_within_days
from hearthbook.operators.keyed import (
    deduplicate_by_txn_id,
    first_per_key,
    top_n_per_key,
    union_all,
)
from hearthbook.period import POSTING_DAYS
from hearthbook.plans.statements.income import (
    income_records,
    deduplicate_income_records,
)
from hearthbook.session import materialise, repartition_small_scan
from hearthbook.sources.accounts import PARENT, with_owner
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_REF, DROP_FILES, LEDGER, TOTAL_TYPE

# Ledger categories excluded from spending.
NON_SPENDING_CATEGORIES = ("Income", "Transfer")


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return monthly income, spending net of refunds, savings and cumulative savings per owner."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    month = F.trunc("txn_date", "month").alias("txn_month")
    income = deduplicate_income_records(
        income_records(repartition_small_scan(warehouse.read(DROP_FILES)))
    ).select("owner_name", month, F.col("txn_amount").alias("earned"))
    spending = (
        warehouse.read(LEDGER)
        .dropna(subset=["txn_date", "txn_amount"])
        .filter(~F.col("txn_cat").isin(*NON_SPENDING_CATEGORIES))
        .groupBy(PARENT, month)
        .agg(F.expr("sum(txn_amount) AS spent"))
    )
    running_total = "sum(saved) OVER (PARTITION BY owner_name ORDER BY txn_month)"
    return (
        union_all([income, with_owner(spending, warehouse.read(ACCOUNT_REF))])
        .groupBy("owner_name", "txn_month")
        .agg(total("earned").alias("income"), total("spent").alias("spending"))
        .selectExpr("*", f"CAST(income - spending AS {TOTAL_TYPE}) AS saved")
        .selectExpr("*", f"CAST({running_total} AS {TOTAL_TYPE}) AS saved_to_date")
        .withColumn("savings_rate", safe_ratio("saved", "income"))
    )


def transfer_pairs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_days: int = POSTING_DAYS,
) -> DataFrame:
    """Match the two legs of card payments and transfers between an owner's accounts."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return find_transfer_pairs(
        warehouse.read(LEDGER), warehouse.read(ACCOUNT_REF), max_days
    )


def find_transfer_pairs(
    ledger: DataFrame, account_ref: DataFrame, max_days: int = POSTING_DAYS
) -> DataFrame:
    """Pair offsetting transactions on different accounts that are each other's best match.

    Candidates are ranked by absolute date difference, then by ``seq``. Only two rows per owner,
    amount and date can therefore match: the earliest, and the earliest on a different account.
    All other rows are pruned before the join.
    """
    txns = with_owner(deduplicate_by_txn_id(ledger), account_ref).filter(
        "txn_date IS NOT NULL AND txn_amount != 0"
    )
    keys = ["owner_name", "txn_amount", "txn_date"]
    per_account = first_per_key(txns, [*keys, "account_id"], ["seq"])
    eligible = materialise(
        top_n_per_key(per_account, keys, ["seq"], 2).select(
            *keys, "account_id", "txn_id", "seq"
        )
    )

    def select_leg(prefix: str, condition: str) -> DataFrame:
        leg_cols = [
            f"{col} AS {prefix}_{col}" for col in ("txn_date", "account_id", "txn_id")
        ]
        return eligible.filter(condition).selectExpr(
            "owner_name",
            "abs(txn_amount) AS txn_amount",
            f"seq AS {prefix}_seq",
            *leg_cols,
        )

    def build_rank_expr(leg: str, other_leg: str) -> str:
        window = f"PARTITION BY {leg}_seq ORDER BY abs(day_shift), {other_leg}_seq"
        return f"row_number() OVER ({window}) AS {leg}_choice"

    candidates = join_within_days(
        select_leg("out", "txn_amount > 0"),
        select_leg("in", "txn_amount < 0"),
        ["owner_name", "txn_amount"],
        ("out_txn_date", "in_txn_date"),
        max_days,
    )
    return (
        candidates.filter("out_account_id != in_account_id")
        .selectExpr("*", build_rank_expr("out", "in"), build_rank_expr("in", "out"))
        .filter("out_choice = 1 AND in_choice = 1")
        .select("out_txn_id", "in_txn_id", "owner_name", "txn_amount", "day_shift")
    )
