"""Spending reports by category. The empty label is treated as a separate category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import total
from hearthbook.operators.joins import lookup_join
from hearthbook.sources.accounts import PARENT, with_owner
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_REF, LEDGER, MONEY_TYPE, TOTAL_TYPE

_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# Amounts below this limit keep cent precision when cast to double.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def category_frequency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count transactions, active days and distinct parent accounts per category and month."""
    # Track the days of each month in a bitmask to avoid a second distinct count.
    return (
        _read_txns_with_month(Warehouse(spark, data_dir, work_dir))
        .groupBy("txn_cat", "txn_month", PARENT)
        .agg(
            F.expr("count(*) AS txns"),
            F.expr("bit_or(shiftleft(1L, day(txn_date))) AS days"),
        )
        .groupBy("txn_cat", "txn_month")
        .agg(
            F.expr("sum(txns) AS txn_count"),
            F.expr("bigint(bit_count(bit_or(days))) AS active_days"),
            F.expr(f"count({PARENT}) AS parent_count"),
        )
    )


def category_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return monthly outflow, inflow, net spend and month-over-month change per category."""
    window = "OVER (PARTITION BY txn_cat ORDER BY txn_month)"
    is_consecutive = f"lag(txn_month) {window} = add_months(txn_month, -1)"
    net_change = f"if({is_consecutive}, net_spend - lag(net_spend) {window}, NULL)"
    return (
        _read_txns_with_month(Warehouse(spark, data_dir, work_dir))
        .groupBy("txn_cat", "txn_month")
        .agg(
            total("greatest(txn_amount, 0)").alias("money_out"),
            total("greatest(-txn_amount, 0)").alias("money_in"),
            total("txn_amount").alias("net_spend"),
        )
        .selectExpr("*", f"CAST({net_change} AS {TOTAL_TYPE}) AS net_change")
    )


def spend_subtotals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up outflows by owner, parent account and category; ``*`` marks a rolled-up column."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    rollup_cols = ["owner_name", PARENT, "txn_cat"]
    per_category = (
        warehouse.read(LEDGER)
        .filter("txn_amount > 0")
        .groupBy(PARENT, "txn_cat")
        .agg(F.expr("count(*) AS txns"), F.expr("sum(txn_amount) AS spent"))
    )
    return (
        with_owner(per_category, warehouse.read(ACCOUNT_REF))
        .rollup(*rollup_cols)
        .agg(
            F.expr(
                "array('category', 'parent', 'owner', 'all')[bit_count(grouping_id())] grain"
            ),
            F.expr("sum(txns) AS txn_count"),
            total("spent").alias("money_out"),
        )
        .fillna("*", rollup_cols)
        .select("grain", *rollup_cols, "txn_count", "money_out")
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per category, for setting budgets."""
    return estimate_amount_quantiles(Warehouse(spark, data_dir, work_dir).read(LEDGER))


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles with a mergeable sketch. Each is an amount observed in its category."""
    probs = ", ".join(map(str, _QUANTILES.values()))
    purchases = ledger.filter("txn_amount > 0").selectExpr(
        "*", "double(txn_amount) AS estimate"
    )
    estimates = (
        purchases.groupBy("txn_cat")
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr(
                f"percentile_approx(estimate, array({probs}), {_RANK_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            "txn_cat", "txn_count", "posexplode(estimates) AS (level, estimate)"
        )
    )
    # The sketch uses doubles, so recover cent precision for large estimates from the source rows.
    large_amounts = (
        purchases.filter(f"txn_amount >= {_MAX_EXACT_DOUBLE_AMOUNT}")
        .groupBy("txn_cat", "estimate")
        .agg(F.expr("min(txn_amount) AS exact"))
    )
    amount_expr = f"coalesce(exact, try_cast(estimate AS {MONEY_TYPE}))"
    return (
        lookup_join(estimates, large_amounts, ["txn_cat", "estimate"], "left")
        .groupBy("txn_cat", "txn_count")
        .agg(
            *(
                F.expr(f"max({amount_expr}) FILTER (WHERE level = {index}) AS {name}")
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def _read_txns_with_month(warehouse: Warehouse) -> DataFrame:
    dated_txns = warehouse.read(LEDGER).filter("txn_date IS NOT NULL")
    return dated_txns.withColumn("txn_month", F.trunc("txn_date", "month"))
