"""Reports on spending trends, recurring charges and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import total
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.ordered import lower_median
from hearthbook.session import materialise
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, MONEY_TYPE, TOTAL_TYPE

# A recurring charge needs at least _MIN_CHARGE_DAYS distinct dates, a median gap of at least a
# week, and at least 75% of its gaps within _GAP_TOLERANCE_DAYS of the median.
_MIN_CHARGE_DAYS = 4
_MIN_PERIOD_DAYS = 7
_GAP_TOLERANCE_DAYS = 3

# Minimum sample size per parent account and category for outlier detection.
_MIN_PURCHASES = 10


def rolling_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return daily, rolling 30-day and prior 30-day spend per parent account and spending date."""

    def build_rolling_sum(from_days_ago: int, to_days_ago: int) -> str:
        frame = f"RANGE BETWEEN {from_days_ago} PRECEDING AND {to_days_ago} PRECEDING"
        window = f"PARTITION BY {PARENT} ORDER BY txn_date {frame}"
        return f"CAST(coalesce(sum(day_spend) OVER ({window}), 0) AS {TOTAL_TYPE})"

    return (
        Warehouse(spark, data_dir, work_dir)
        .read(LEDGER)
        .filter(f"txn_amount > 0 AND {PARENT} IS NOT NULL AND txn_date IS NOT NULL")
        .groupBy(PARENT, "txn_date")
        .agg(total("txn_amount").alias("day_spend"))
        .selectExpr(
            "*",
            f"{build_rolling_sum(29, 0)} AS spend_30d",
            f"{build_rolling_sum(59, 30)} AS prior_30d",
        )
    )


def recurring_charges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect subscriptions and regular bills, with their billing period and next due date."""
    gaps = "transform(sequence(1, size(days) - 1), i -> datediff(days[i], days[i - 1]))"
    regular_gaps = (
        f"filter(gaps, gap -> abs(gap - period_days) <= {_GAP_TOLERANCE_DAYS})"
    )
    return (
        Warehouse(spark, data_dir, work_dir)
        .read(LEDGER)
        .filter("txn_amount > 0 AND txn_name IS NOT NULL AND txn_date IS NOT NULL")
        .groupBy("account_id", "txn_name", "txn_amount")
        # Collect distinct dates so the array size is bounded by the date range, not the row count.
        .agg(F.expr("sort_array(collect_set(txn_date)) AS days"))
        .selectExpr(
            "*", f"if(size(days) >= {_MIN_CHARGE_DAYS}, sort_array({gaps}), NULL) gaps"
        )
        .selectExpr(
            "*", "explode(slice(gaps, int((size(gaps) + 1) / 2), 1)) AS period_days"
        )
        .filter(
            f"period_days >= {_MIN_PERIOD_DAYS} AND 4 * size({regular_gaps}) >= 3 * size(gaps)"
        )
        .selectExpr(
            "* EXCEPT (days, gaps)",
            "bigint(size(days)) AS charge_days",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
            "array_max(days) + period_days AS next_due",
        )
    )


def unusual_amounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    deviations: int = 10,
) -> DataFrame:
    """Return charges that are unusually high for their parent account and category."""
    return find_outliers(Warehouse(spark, data_dir, work_dir).read(LEDGER), deviations)


def find_outliers(ledger: DataFrame, deviations: int = 10) -> DataFrame:
    """Return purchases more than ``deviations`` median absolute deviations above the group median.

    Both medians are exact and are computed from histograms of the amounts.
    """
    keys = [PARENT, "txn_cat"]
    purchases = ledger.filter(
        f"txn_amount > 0 AND {PARENT} IS NOT NULL AND txn_cat != ''"
    )
    counts = purchases.groupBy(*keys, "txn_amount").agg(F.expr("count(*) AS row_count"))
    sizes = counts.groupBy(*keys).agg(F.expr("sum(row_count) AS group_size"))
    amounts = materialise(
        lookup_join(counts, sizes.filter(f"group_size >= {_MIN_PURCHASES}"), keys)
    )
    abs_deviations = (
        lookup_join(
            amounts, lower_median(amounts, keys, "txn_amount", "median_amount"), keys
        )
        .withColumn(
            "distance", F.expr(f"CAST(abs(txn_amount - median_amount) AS {MONEY_TYPE})")
        )
        .groupBy(*keys, "median_amount", "group_size", "distance")
        .agg(F.expr("sum(row_count) AS row_count"))
    )
    stats = lower_median(
        abs_deviations, [*keys, "median_amount"], "distance", "median_deviation"
    )
    return (
        lookup_join(purchases, stats.filter("median_deviation > 0"), keys)
        .filter(f"txn_amount - median_amount > {deviations} * median_deviation")
        .select(
            "seq", "txn_id", *keys, "txn_amount", "median_amount", "median_deviation"
        )
    )
