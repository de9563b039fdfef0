"""Compare ledger snapshots taken before each pipeline stage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import union_all
from hearthbook.plans.ledger import UNLABELLED
from hearthbook.plans.ledger.build import build_ledger
from hearthbook.plans.ledger.corrections import apply_edits
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER

STAGE_SNAPSHOTS = ("before_build", "before_edits", "before_predict")


def ledger_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the ledger, apply edits, and summarise the three snapshots taken along the way."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse.back_up(LEDGER, "before_build")
    build_ledger(spark, data_dir, warehouse.work_dir)
    warehouse.back_up(LEDGER, "before_edits")
    apply_edits(spark, data_dir, warehouse.work_dir)
    warehouse.back_up(LEDGER, "before_predict")
    return summarise_snapshots(warehouse, STAGE_SNAPSHOTS)


def restore_ledger(
    spark: SparkSession, data_dir: str, work_dir: str, label: str
) -> DataFrame:
    """Roll the ledger back to a snapshot and return it."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse.restore(LEDGER, label)
    return warehouse.read(LEDGER)


def summarise_snapshots(warehouse: Warehouse, labels: Iterable[str]) -> DataFrame:
    """Return row counts, label status counts and total amount per snapshot and parent account."""
    snapshots = union_all(
        warehouse.read(LEDGER, label).withColumn("snapshot_label", F.lit(label))
        for label in labels
    )
    return (
        snapshots.filter(f"{PARENT} IS NOT NULL")
        .groupBy("snapshot_label", PARENT)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({UNLABELLED}) AS unlabelled_rows"),
            F.expr("count_if(txn_cat_flag) AS confirmed_rows"),
            F.expr("sum(coalesce(txn_amount, 0)) AS total_amount"),
        )
    )
