"""Profile the stored tables for completeness, orphaned keys and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import tables
from hearthbook.operators.joins import find_heavy_hitters
from hearthbook.operators.keyed import deduplicate_by_txn_id, union_all, unseen
from hearthbook.period import LOOK_BACK_DAYS
from hearthbook.sources.accounts import PARENT, with_parent
from hearthbook.sources.warehouse import Warehouse

# Check name -> (referencing table, foreign key column, referenced table).
_FOREIGN_KEYS = {
    "txn_account": (tables.RAW_TXNS, "account_id", tables.ACCOUNT_INFO),
    "balance_account": (tables.RAW_BALANCES, "account_id", tables.ACCOUNT_INFO),
    "edit_txn": (tables.SHEET_EDITS, "txn_id", tables.LEDGER),
    "ledger_parent": (tables.LEDGER, PARENT, tables.ACCOUNT_REF),
    "feed_source": (tables.FEED_RESPONSES, "source_name", tables.FEED_SOURCES),
}

_JOIN_KEYS = ("txn_id", "account_id", PARENT, "txn_name")

_ESTIMATED_COLUMNS = {
    "distinct_ids": "txn_id",
    "distinct_accounts": "account_id",
    "distinct_names": "txn_name",
    "distinct_merchants": "merchant_name",
}

# 2^15 registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def profile_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return row and non-null counts for each column of the stored tables."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return union_all(
        profile_columns(warehouse.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in tables.STORED_TABLES
    )


def hot_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, one_in: int = 100
) -> DataFrame:
    """Return join key values, including null, found in more than ``1 / one_in`` of a table's rows.

    Joins spread the rows of these skewed keys across multiple tasks.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    return union_all(
        find_heavy_hitters(warehouse.read(table), [column], one_in).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS key_value",
            "row_count",
            "share",
        )
        for table in (tables.RAW_TXNS, tables.LEDGER)
        for column in _JOIN_KEYS
        if column in table.types
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row and non-null counts for each column in a single pass."""
    count_exprs = [f"count({column}) AS {column}" for column in df.columns]
    return (
        df.selectExpr("count(*) AS row_count", *count_exprs)
        .unpivot("row_count", None, "column_name", "non_null_count")
        .select("column_name", "row_count", "non_null_count")
    )


def preview_txns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, row_count: int = 5
) -> DataFrame:
    """Return the first ``row_count`` stored transactions in ``seq`` order, numbered from 1."""
    return (
        Warehouse(spark, data_dir, work_dir)
        .read(tables.RAW_TXNS)
        .select("seq", "txn_id", "account_id", "txn_date", "txn_name", "txn_amount")
        .orderBy("seq")
        .limit(row_count)
        .selectExpr("sort_array(collect_list(struct(*))) AS head")
        .selectExpr("posexplode(head) AS (place, txn)")
        .selectExpr("place + 1 AS row_no", "txn.*")
    )


def lookup_by_name(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    txn_name: str = "MONTHLY SERVICE CHARGE",
) -> DataFrame:
    """Return the stored sheet edits whose description matches ``txn_name`` exactly."""
    edits = Warehouse(spark, data_dir, work_dir).read(tables.SHEET_EDITS)
    return edits.filter(F.col("txn_name") == txn_name)


def orphan_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find orphaned account, parent, source and transaction keys, which cause jobs to drop rows."""
    warehouse = Warehouse(spark, data_dir, work_dir)

    def find_orphans(
        check: str, source: tables.Table, column: str, target: tables.Table
    ) -> DataFrame:
        key_counts = (
            warehouse.read(source)
            .filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .count()
        )
        return unseen(key_counts, warehouse.read(target), [column]).selectExpr(
            f"'{check}' AS check_name",
            f"{column} AS missing_value",
            "count AS row_count",
        )

    return union_all(
        find_orphans(check, *foreign_key)
        for check, foreign_key in _FOREIGN_KEYS.items()
    )


def late_arrivals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Summarise transaction load delays in days per parent account, with exact quantiles.

    Quantiles are computed from a histogram of whole days, which stays small even for the largest
    parent account.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    delay_counts = (
        deduplicate_by_txn_id(warehouse.read(tables.RAW_TXNS))
        .selectExpr("account_id", "datediff(create_dt, txn_date) AS delay")
        .filter("delay IS NOT NULL")
        .groupBy("account_id", "delay")
        .count()
    )
    return (
        with_parent(delay_counts, warehouse.read(tables.ACCOUNT_INFO))
        .groupBy(PARENT, "delay")
        .agg(F.expr("sum(count) AS txns"))
        .selectExpr(
            "*",
            f"sum(txns) OVER (PARTITION BY {PARENT} ORDER BY delay) AS reached",
            f"sum(txns) OVER (PARTITION BY {PARENT}) AS n",
        )
        .groupBy(PARENT)
        .agg(
            F.expr("sum(txns) AS txn_count"),
            F.expr(f"sum(if(delay > {look_back_days}, txns, 0)) AS late_count"),
            F.expr("min(delay) FILTER (WHERE 2 * reached >= n) AS median_delay"),
            F.expr("min(delay) FILTER (WHERE 100 * reached >= 99 * n) AS p99_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ids, accounts, descriptions and merchants per month and overall (``all``).

    The table is scanned once; the overall counts come from merging monthly HyperLogLog sketches.
    """
    # Hash values first: the sketch ignores empty strings, which count as a distinct value here.
    sketches = [
        F.expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}) {name}"
        )
        for name, column in _ESTIMATED_COLUMNS.items()
    ]
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _ESTIMATED_COLUMNS
    ]
    return (
        Warehouse(spark, data_dir, work_dir)
        .read(tables.RAW_TXNS)
        .filter("txn_date IS NOT NULL")
        .groupBy(F.trunc("txn_date", "month").alias("month"))
        .agg(F.expr("count(*) AS row_count"), *sketches)
        .selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period_name"
        )
        .groupBy("period_name")
        .agg(F.expr("sum(row_count) AS row_count"), *estimates)
    )
