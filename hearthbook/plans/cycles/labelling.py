"""Run the ledger cycle's labelling steps as standalone jobs and report their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.plans.categories.label_index import NEIGHBOUR_COUNT, label_index
from hearthbook.plans.categories.predict import predict_categories, with_vote
from hearthbook.plans.categories.training import update_training
from hearthbook.plans.ledger import UNLABELLED
from hearthbook.plans.ledger.corrections import (
    CORRECTABLE,
    apply_edits,
    read_corrections,
)
from hearthbook.session import materialise, tidy
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER


def ledger_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply edits, predict categories for unlabelled rows and return the ledger's corrections.

    The result has one row per ``edit`` or ``guess`` applied to a ledger row, with the values in
    effect from that ``revision`` onwards.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    apply_edits(spark, data_dir, warehouse.work_dir)
    predict_categories(spark, data_dir, warehouse.work_dir)
    corrections = read_corrections(warehouse).join(
        warehouse.read(LEDGER.only("seq", "txn_id")), "seq"
    )
    return corrections.select("seq", "txn_id", "revision", "cause", *CORRECTABLE)


@tidy
def guesses_after_learning(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Compare predictions for unlabelled descriptions before and after training on new labels.

    This shows reviewers the effect of their newly confirmed rows. The label index is updated
    incrementally rather than rebuilt.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    unlabelled = warehouse.read(LEDGER).filter(f"{UNLABELLED} AND txn_name IS NOT NULL")
    name_counts = materialise(unlabelled.groupBy("txn_name").count())
    prior_predictions = with_vote(
        name_counts, label_index(warehouse, k)
    ).withColumnRenamed("vote", "before")
    update_training(spark, data_dir, warehouse.work_dir)
    return with_vote(
        materialise(prior_predictions), label_index(warehouse, k)
    ).selectExpr(
        "txn_name",
        "count AS row_count",
        "before.label AS guess_before",
        "vote.label AS guess_after",
        "coalesce(vote.votes, 0) AS votes",
    )
