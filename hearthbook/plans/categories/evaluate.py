"""Evaluate the k-nearest-neighbour (k-NN) classifier and find likely mislabelled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio
from hearthbook.functions.votes import majority
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.neighbours import find_nearest_examples
from hearthbook.plans.categories.label_index import NEIGHBOUR_COUNT, label_index
from hearthbook.plans.categories.predict import find_training_neighbours, with_vote
from hearthbook.session import materialise, tidy
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, TRAINING_LABELS

# Selects rows with a ground-truth label to evaluate predictions against.
HAS_TRUE_LABEL = "txn_cat_flag AND txn_cat != ''"


@tidy
def evaluate_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Return the k-NN confusion matrix for confirmed rows not yet in the training set."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    training_df = warehouse.read(TRAINING_LABELS)
    class_total = "sum(row_count) OVER (PARTITION BY actual_cat)"
    return (
        with_vote(
            _build_test_set(warehouse.read(LEDGER), training_df),
            label_index(warehouse, k),
        )
        .groupBy("actual_cat", F.expr("coalesce(vote.label, '') AS predicted_cat"))
        .agg(F.expr("sum(count) AS row_count"))
        .withColumn("share_of_actual", safe_ratio("row_count", class_total))
    )


def tune_neighbour_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, largest_k: int = 20
) -> DataFrame:
    """Compute k-NN accuracy for each k up to ``largest_k`` from a single neighbour search."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    training_df = warehouse.read(TRAINING_LABELS)
    test_df = _build_test_set(warehouse.read(LEDGER), training_df)
    neighbours_df = find_training_neighbours(test_df, label_index(warehouse, largest_k))
    outcomes_df = (
        lookup_join(test_df, neighbours_df, "txn_name", "left")
        .selectExpr(
            "*", "neighbours.label AS labels", f"explode(sequence(1, {largest_k})) AS k"
        )
        .withColumn("vote", majority("slice(labels, 1, k)"))
        .selectExpr(
            "k", "count AS tested", "if(vote.label = actual_cat, count, 0) AS correct"
        )
    )
    all_k_df = spark.range(1, largest_k + 1, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L"
    )
    return (
        outcomes_df.union(all_k_df)
        .groupBy("k")
        .agg(F.expr("sum(tested) AS tested"), F.expr("sum(correct) AS correct"))
        .selectExpr(
            "collect_list((k, tested, correct)) AS scores",
            "min_by(k, (-correct, k)) AS best_k",
        )
        .selectExpr("inline(scores)", "best_k")
        .withColumns(
            {
                "accuracy": safe_ratio("correct", "tested"),
                "is_best": F.expr("k = best_k"),
            }
        )
        .drop("best_k")
    )


@tidy
def suspect_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return training rows where most of the ten nearest neighbours agree on a different label."""
    return find_suspect_labels(
        Warehouse(spark, data_dir, work_dir).read(TRAINING_LABELS)
    )


def find_suspect_labels(training_df: DataFrame, k: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Return rows where more than half of the ``k`` nearest neighbours agree on a different label.

    Neighbours with the row's own ``txn_id`` are excluded.
    """
    # Only a duplicated id needs a separate search that excludes it. All other rows with the same
    # description share one search, which fetches k + 1 neighbours to allow for the self-match.
    duplicate_ids_df = training_df.groupBy("txn_id").count().filter("count > 1")
    examples_df = materialise(
        lookup_join(
            training_df,
            duplicate_ids_df.selectExpr("txn_id", "txn_id AS origin"),
            "txn_id",
            "left",
        )
        .selectExpr("seq", "txn_id", "txn_name AS text", "txn_cat AS label", "origin")
        .filter("text IS NOT NULL")
    )
    labelled_df = examples_df.filter("label IS NOT NULL")
    neighbours_df = find_nearest_examples(
        labelled_df.select("text", "origin"), examples_df, k + 1
    )
    return (
        lookup_join(
            labelled_df.selectExpr("*", "(text, origin) AS search"),
            neighbours_df.selectExpr("(text, origin) AS search", "neighbours"),
            "search",
        )
        .withColumn(
            "labels",
            F.expr(f"slice(filter(neighbours, n -> n.seq != seq), 1, {k}).label"),
        )
        .withColumn("vote", majority("labels"))
        .filter(f"2 * vote.votes > {k} AND vote.label != label")
        .selectExpr(
            "seq",
            "txn_id",
            "text AS txn_name",
            "label AS txn_cat",
            "vote.label AS suggested_cat",
            "vote.votes",
        )
    )


def exclude_training_rows(ledger_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return ledger rows that have a description and whose id is not in the training set."""
    training_ids_df = training_df.select("txn_id").distinct()
    return lookup_join(
        ledger_df.filter("txn_name IS NOT NULL"), training_ids_df, "txn_id", "left_anti"
    )


def _build_test_set(ledger_df: DataFrame, training_df: DataFrame) -> DataFrame:
    holdout_df = exclude_training_rows(ledger_df.filter(HAS_TRUE_LABEL), training_df)
    return materialise(
        holdout_df.groupBy("txn_name", F.col("txn_cat").alias("actual_cat")).count()
    )
