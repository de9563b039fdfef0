"""Apply the cleanup rules in place so that downstream jobs read the cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import union_all, unseen
from hearthbook.operators.places import ROW_POSITION, flag_by_position
from hearthbook.plans.cleanup import rules
from hearthbook.plans.cycles.stages import Run
from hearthbook.session import run_concurrently, materialise
from hearthbook.sources.accounts import MANUAL_ACCOUNT_MARKER
from hearthbook.sources.removals import remove_listed, get_removal_log_table
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import BLOCKLIST, FETCHED_TXNS, LEDGER, PULLED_EDITS, Table

_GROUPINGS = (
    (FETCHED_TXNS, rules.RAW_GROUPING),
    (LEDGER, rules.LEDGER_GROUPING),
    (PULLED_EDITS, rules.EDIT_GROUPING),
)
_REPORT_NAME = "cleanup_outcomes"


def adopt_cleaned_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the transactions, the ledger and the corrections in place; return each row's outcome.

    A table is backed up as ``before_cleanup`` before any rows are deleted. If a table is already
    clean, neither it nor its backup is modified.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)

    def classify_table(table: Table, grouping: Sequence[str]) -> DataFrame:
        outcomes = classify_cleanup_outcomes(
            warehouse.read_placed(table), warehouse.read(BLOCKLIST), grouping
        )
        return outcomes.select(F.lit(table.name).alias("table_name"), "*")

    def save_outcomes() -> None:
        outcome_dfs = run_concurrently(
            spark, *(partial(classify_table, *pair) for pair in _GROUPINGS)
        )
        warehouse.save(_REPORT_NAME, union_all(outcome_dfs))

    def remove_rejected_rows(table: Table) -> None:
        outcomes = warehouse.read_output(_REPORT_NAME).filter(
            F.col("table_name") == table.name
        )
        rejected = outcomes.filter("outcome != 'kept'").withColumnRenamed(
            "outcome", "reason"
        )
        remove_listed(warehouse, table, rejected, "before_cleanup")

    run = Run(warehouse, "cleanup")
    run.stage("judge", save_outcomes)
    run.stage(
        "adopt", *(partial(remove_rejected_rows, table) for table, _ in _GROUPINGS)
    )
    run.finish()
    return warehouse.read_output(_REPORT_NAME)


def purge_and_clean(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pattern: str = MANUAL_ACCOUNT_MARKER,
) -> DataFrame:
    """Purge accounts, then clean the tables; return every row ever removed, with its ``reason``."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    rules.purge_accounts_like(spark, data_dir, warehouse.work_dir, pattern)
    adopt_cleaned_tables(spark, data_dir, warehouse.work_dir)
    removed = union_all(
        warehouse.read(get_removal_log_table(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, _ in _GROUPINGS
    )
    return removed.withColumnRenamed("row_seq", "seq").distinct()


def classify_cleanup_outcomes(
    df: DataFrame, blocklist: DataFrame, grouping: Sequence[str]
) -> DataFrame:
    """Return each row's ``outcome``: ``kept``, or the first of the four rules that drops it.

    ``df`` must include row positions, which let each rule shuffle only the columns it compares.
    """
    # Materialise each list so the broadcast decision uses its own size, not the whole blocklist's.
    blocked = {
        kind: materialise(rules.get_blocked_values(blocklist, kind))
        for kind in ("txn_name", "txn_id")
    }
    df = flag_by_position(
        df,
        unseen(rules.deduplicate_by_id(df), blocked["txn_id"], ["txn_id"]),
        "is_chosen",
    )
    groups = (
        df.filter("is_chosen")
        .dropna(subset=list(grouping))
        .groupBy(*grouping)
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr(
                f"struct(min({ROW_POSITION}.file) AS file, min({ROW_POSITION}.number) AS number) AS {ROW_POSITION}"
            ),
        )
    )
    df = flag_by_position(df, groups.filter("group_size = 1"), "is_alone")
    for column, values in blocked.items():
        df = lookup_join(
            df, values.withColumn(f"{column}_blocked", F.lit(True)), column, "left"
        )
    return df.selectExpr(
        "seq",
        "txn_id",
        """CASE WHEN txn_id_blocked THEN 'blocked_id' WHEN NOT is_chosen THEN 'repeated_id'
            WHEN NOT is_alone THEN 'ambiguous' WHEN txn_name_blocked THEN 'blocked_name'
            ELSE 'kept' END AS outcome""",
    )
