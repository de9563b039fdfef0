"""Reconcile statement lines against the ledger to find transactions missing from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import join_within_days, lookup_join
from hearthbook.operators.keyed import first_per_key
from hearthbook.period import POSTING_DAYS
from hearthbook.plans.statements.lines import read_statement_lines
from hearthbook.session import materialise
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER

_CHARGE_KEY = [PARENT, "txn_date", "txn_amount"]


def statement_reconciliation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_days: int = POSTING_DAYS,
) -> DataFrame:
    """Return each statement line whose parent is in the ledger, with its ledger match or nulls."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return match_lines_to_ledger(
        read_statement_lines(warehouse), warehouse.read(LEDGER), max_days
    )


def match_lines_to_ledger(
    lines: DataFrame, ledger: DataFrame, max_days: int = POSTING_DAYS
) -> DataFrame:
    """Match each line to the ledger row with the same parent and amount and the nearest date.

    Ties go to the lowest ``seq``, so only the first ledger row of a day can match. Both sides are
    therefore deduplicated by parent, amount and date before the join.
    """
    eligible_lines = lookup_join(
        lines, ledger.select(PARENT).distinct(), PARENT, "left_semi"
    )
    lines = materialise(eligible_lines.select("txn_id", *_CHARGE_KEY))
    ledger_charges = first_per_key(
        ledger.dropna(subset=_CHARGE_KEY), _CHARGE_KEY, ["seq"]
    ).selectExpr(
        PARENT,
        "txn_amount",
        "txn_date AS ledger_date",
        "txn_id AS ledger_txn_id",
        "seq",
    )
    candidates = join_within_days(
        lines.select(*_CHARGE_KEY).distinct(),
        ledger_charges,
        [PARENT, "txn_amount"],
        ("txn_date", "ledger_date"),
        max_days,
    )
    best_matches = first_per_key(candidates, _CHARGE_KEY, [F.abs("day_shift"), "seq"])
    return lookup_join(lines, best_matches, _CHARGE_KEY, "left").select(
        *lines.columns, "ledger_txn_id", "day_shift"
    )
