"""Rule-based cleanup of the stored tables.

Four rules apply in order: drop blocked ids; deduplicate by id, preferring a confirmed row; drop
every row whose grouping key is not unique; drop blocked descriptions. The default grouping
columns exclude the date, so recurring charges count as duplicates. For that reason the result is
written alongside the original table, with a report of the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key, union_all, unseen
from hearthbook.session import run_concurrently, materialise, tidy
from hearthbook.sources.accounts import MANUAL_ACCOUNT_MARKER, PARENT
from hearthbook.sources.removals import remove_rows
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import (
    BLOCKLIST,
    FETCHED_TXNS,
    LEDGER,
    RAW_TXNS,
    SHEET_EDITS,
    Table,
)

RAW_GROUPING = ("account_id", "txn_name", "txn_amount")
LEDGER_GROUPING = ("account_id", PARENT, "account_name", "txn_name", "txn_amount")
EDIT_GROUPING = (PARENT, "txn_name", "txn_amount")

_RAW_SUMMARY_COLUMNS = ["account_id", "txn_date", "txn_name", "txn_amount"]


@tidy
def clean_raw_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grouping: Sequence[str] = RAW_GROUPING,
) -> DataFrame:
    """Save ``raw_txns_cleaned``: the transactions without blocked, duplicate or ambiguous rows."""
    cleaned = clean_table(Warehouse(spark, data_dir, work_dir), RAW_TXNS, grouping)
    return cleaned.select("txn_id", "seq", *_RAW_SUMMARY_COLUMNS)


@tidy
def clean_ledger_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grouping: Sequence[str] = LEDGER_GROUPING,
) -> DataFrame:
    """Save ``ledger_txns_cleaned``: the ledger without blocked, duplicate or ambiguous rows."""
    return clean_table(Warehouse(spark, data_dir, work_dir), LEDGER, grouping)


@tidy
def clean_edit_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grouping: Sequence[str] = EDIT_GROUPING,
) -> DataFrame:
    """Save ``sheet_edits_cleaned``: corrections without blocked, duplicate or ambiguous rows."""
    cleaned = clean_table(Warehouse(spark, data_dir, work_dir), SHEET_EDITS, grouping)
    return cleaned.selectExpr("txn_id", "* EXCEPT (txn_id)")


def duplicate_histogram(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each table's rows by duplicate group size, to preview what a cleanup would delete."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    blocklist = warehouse.read(BLOCKLIST)
    groupings = (
        (RAW_TXNS, RAW_GROUPING),
        (LEDGER, LEDGER_GROUPING),
        (SHEET_EDITS, EDIT_GROUPING),
    )
    return union_all(
        compute_group_size_histogram(
            find_duplicate_groups(warehouse.read(table), blocklist, grouping)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table, grouping in groupings
    )


def purge_accounts_like(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pattern: str = MANUAL_ACCOUNT_MARKER,
) -> DataFrame:
    """Remove the rows of accounts whose id matches a regular expression; return the rest."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    reason = F.when(F.col("account_id").rlike(pattern), "purged")
    flagged_txns = warehouse.read(FETCHED_TXNS).withColumn("reason", reason)
    remove_rows(warehouse, FETCHED_TXNS, flagged_txns, "before_purge")
    return warehouse.read(RAW_TXNS).select("seq", "txn_id", *_RAW_SUMMARY_COLUMNS)


def clean_table(
    warehouse: Warehouse, table: Table, grouping: Sequence[str]
) -> DataFrame:
    """Save ``<table>_cleaned`` and ``<table>_group_sizes``, and return the cleaned table."""
    df = warehouse.read(table)
    blocklist = warehouse.read(BLOCKLIST)
    groups = materialise(find_duplicate_groups(df, blocklist, grouping))
    singletons = groups.filter("group_size = 1")
    allowed = lookup_join(
        singletons, get_blocked_values(blocklist, "txn_name"), "txn_name", "left_anti"
    )
    retained = df.join(allowed.select("seq"), "seq", "left_semi")
    cleaned, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(f"{table.name}_cleaned", retained),
        lambda: warehouse.save(
            f"{table.name}_group_sizes", compute_group_size_histogram(groups)
        ),
    )
    return cleaned


def find_duplicate_groups(
    df: DataFrame, blocklist: DataFrame, grouping: Sequence[str]
) -> DataFrame:
    """Return each group's size after dropping blocked ids and deduplicating by id.

    ``seq`` and ``txn_name`` are only meaningful for single-row groups. Rows with a null in a
    grouping column are excluded.
    """
    return (
        unseen(
            deduplicate_by_id(df), get_blocked_values(blocklist, "txn_id"), ["txn_id"]
        )
        .dropna(subset=list(grouping))
        .groupBy(*grouping)
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr("min(seq) AS first_seq"),
            F.expr(
                "txn_name AS name"
                if "txn_name" in grouping
                else "min(txn_name) AS name"
            ),
        )
        .selectExpr("group_size", "first_seq AS seq", "name AS txn_name")
    )


def compute_group_size_histogram(groups: DataFrame) -> DataFrame:
    """Count the rows (not groups) for each group size."""
    return groups.groupBy("group_size").agg(F.expr("sum(group_size) AS row_count"))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the first confirmed row per id, or the first row if none is confirmed."""
    confirmed_first = (
        [F.desc_nulls_last("txn_cat_flag")] if "txn_cat_flag" in df.columns else []
    )
    return first_per_key(df, ["txn_id"], [*confirmed_first, "seq"])


def get_blocked_values(blocklist: DataFrame, column: str) -> DataFrame:
    """Return the distinct blocklisted values for ``column`` (``txn_id`` or ``txn_name``)."""
    entries = blocklist.filter(f"entry_kind = '{column}' AND entry_value IS NOT NULL")
    return entries.selectExpr(f"entry_value AS {column}").distinct()
