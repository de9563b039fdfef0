"""Spending reports by merchant and by transaction description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio, total
from hearthbook.operators.keyed import deduplicate_by_txn_id, top_n_per_key
from hearthbook.session import materialise
from hearthbook.sources.accounts import PARENT, with_parent
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, LEDGER, RAW_TXNS

# A sketch tracking _ITEMS_TIMES_SHARE / share items limits count error to 6% of that share.
_ITEMS_TIMES_SHARE = 60

# Spark's approx_top_k sketch tracks at most one million items.
_MIN_SHARE = _ITEMS_TIMES_SHARE / 1_000_000


def last_purchase(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest purchase and the purchase count per account and merchant."""
    return (
        _read_purchases(Warehouse(spark, data_dir, work_dir))
        .filter("txn_date IS NOT NULL")
        .groupBy("account_id", "merchant_name")
        .agg(
            F.expr("max((txn_date, seq, txn_id, txn_amount)) AS latest"),
            F.expr("count(*) AS purchase_count"),
        )
        .selectExpr(
            "account_id",
            "merchant_name",
            "latest.txn_date AS last_date",
            "latest.txn_id AS last_txn_id",
            "latest.txn_amount AS last_amount",
            "purchase_count",
        )
    )


def top_merchants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, places: int = 10
) -> DataFrame:
    """Return the top ``places`` merchants by spend per parent account, with their spend share."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    per_account = (
        _read_purchases(warehouse)
        .groupBy("account_id", "merchant_name")
        .agg(F.expr("sum(txn_amount) AS spent"), F.expr("count(*) AS txns"))
    )
    spending = materialise(
        with_parent(per_account, warehouse.read(ACCOUNT_INFO))
        .groupBy(PARENT, "merchant_name")
        .agg(total("spent").alias("money_out"), F.expr("sum(txns) AS txn_count"))
    )
    parent_totals = spending.groupBy(PARENT).agg(F.expr("sum(money_out) AS all_out"))
    return (
        top_n_per_key(
            spending,
            [PARENT],
            [F.desc("money_out"), "merchant_name"],
            places,
            "rank_no",
        )
        .join(parent_totals, PARENT)
        .withColumn("spend_share", safe_ratio("money_out", "all_out"))
        .select(
            PARENT, "rank_no", "merchant_name", "money_out", "txn_count", "spend_share"
        )
    )


def approx_frequent_descriptions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    share: float = 0.005,
) -> DataFrame:
    """Find descriptions covering at least ``share`` of unconfirmed rows, to prioritise labelling.

    A single-pass frequent-items sketch avoids shuffling by description. The threshold is 10%
    below ``share`` so that estimation error cannot cause false negatives.
    """
    if not _MIN_SHARE <= share <= 1:
        raise ValueError(f"The share must be from {_MIN_SHARE} to 1, not {share}")
    threshold = 0.9 * share
    sketch = f"approx_top_k(txn_name, {int(2 / threshold)}, {round(_ITEMS_TIMES_SHARE / share)})"
    return (
        Warehouse(spark, data_dir, work_dir)
        .read(LEDGER)
        .filter("NOT txn_cat_flag AND txn_name IS NOT NULL")
        .selectExpr("count(*) AS n", f"{sketch} AS frequent")
        .selectExpr("n", "inline(frequent) AS (txn_name, estimated_count)")
        .filter(f"estimated_count >= {threshold} * n")
        .drop("n")
    )


def _read_purchases(warehouse: Warehouse) -> DataFrame:
    return deduplicate_by_txn_id(warehouse.read(RAW_TXNS)).filter(
        "txn_amount > 0 AND account_id IS NOT NULL AND merchant_name IS NOT NULL"
    )
