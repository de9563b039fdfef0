"""Predict transaction categories by a k-nearest-neighbour vote over training descriptions.

Neighbours are ranked by edit distance on the raw text, with ties going to the earlier training row.
A neighbour with a null label counts towards k but does not vote. A prediction depends only on the
description, so each distinct description is searched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.votes import majority
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.neighbours import GramIndex, find_nearest_examples
from hearthbook.operators.sorted_blocks import (
    BlockingConfig,
    find_approximate_neighbours,
)
from hearthbook.plans.categories.label_index import NEIGHBOUR_COUNT, label_index
from hearthbook.plans.ledger import UNLABELLED
from hearthbook.plans.ledger.corrections import CORRECTABLE, GUESS, store_corrections
from hearthbook.plans.statements.lines import read_statement_lines
from hearthbook.session import materialise, tidy
from hearthbook.sources.accounts import with_owner
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_REF, LEDGER

# Descriptions within this edit distance differ by little more than a store number.
CLOSE_DISTANCE = 5

_NEEDS_PREDICTION = f"{UNLABELLED} AND txn_name IS NOT NULL"


@tidy
def predict_categories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Classify unlabelled ledger rows by majority vote of the ``k`` nearest training descriptions.

    Stores the predictions and returns every row's label, with ``predicted`` marking the new ones.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    # The search and the vote join both read these rows; materialise them to join corrections once.
    unlabelled_df = warehouse.read(LEDGER.only("seq", "txn_name", *CORRECTABLE)).filter(
        _NEEDS_PREDICTION
    )
    predictions_df = with_predictions(
        materialise(unlabelled_df), label_index(warehouse, k)
    )
    return store_corrections(
        warehouse, predictions_df.filter("predicted"), GUESS, "predicted"
    ).select("seq", "txn_id", "txn_name", "txn_cat", "txn_cat_flag", "predicted")


@tidy
def nearest_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Explain predictions by listing the nearest training rows for each unlabelled description."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    unlabelled_df = warehouse.read(LEDGER).filter(_NEEDS_PREDICTION)
    return _explode_neighbours(
        find_training_neighbours(unlabelled_df, label_index(warehouse, k))
    )


@tidy
def approx_nearest_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_distance: int = CLOSE_DISTANCE,
    orders: int = BlockingConfig.orders,
    block_size: int = BlockingConfig.block_size,
) -> DataFrame:
    """Find approximate nearest training rows for every ledger description, with high recall.

    A description is compared with the ``block_size`` adjacent training descriptions in each of
    ``orders`` sort orders, so the cost per description is independent of the training set size.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    queries_df = warehouse.read(LEDGER).selectExpr("txn_name AS text")
    neighbours_df = find_approximate_neighbours(
        queries_df,
        label_index(warehouse),
        max_distance,
        BlockingConfig(orders, block_size),
    )
    return _explode_neighbours(
        neighbours_df.withColumnRenamed("text", "txn_name")
    ).drop("rank_no", "train_name")


@tidy
def predict_categories_cutoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_distance: int = CLOSE_DISTANCE,
) -> DataFrame:
    """Predict only from neighbours within ``max_distance``, with vote and distance statistics."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    unlabelled_df = warehouse.read(LEDGER).filter(_NEEDS_PREDICTION)
    votes_df = (
        find_training_neighbours(
            unlabelled_df, label_index(warehouse), max_distance=max_distance
        )
        .withColumn("vote", majority("neighbours.label"))
        .selectExpr(
            "txn_name",
            "vote",
            "size(neighbours) AS found",
            "neighbours[0].distance AS nearest",
        )
    )
    return lookup_join(unlabelled_df, votes_df, "txn_name", "left").selectExpr(
        "seq",
        "txn_id",
        "coalesce(vote.label, '') AS txn_cat",
        "coalesce(vote.votes, 0) AS votes",
        "coalesce(found, 0) AS neighbour_count",
        "nearest AS nearest_distance",
    )


@tidy
def predict_categories_by_owner(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Predict only from the same owner's confirmed rows, so labels never leak across households."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    ledger_df = with_owner(
        warehouse.read(LEDGER), warehouse.read(ACCOUNT_REF)
    ).selectExpr("*", "owner_name AS scope", "txn_name AS text", "txn_cat AS label")
    unlabelled_df = ledger_df.filter(_NEEDS_PREDICTION)
    confirmed_df = ledger_df.filter("txn_cat_flag").select(
        "scope", "text", "seq", "label"
    )
    votes_df = find_nearest_examples(
        unlabelled_df.select("scope", "text"), confirmed_df, k
    ).select("scope", "text", majority("neighbours.label").alias("vote"))
    return lookup_join(unlabelled_df, votes_df, ["scope", "text"], "left").selectExpr(
        "seq",
        "txn_id",
        "owner_name",
        "coalesce(vote.label, '') AS txn_cat",
        "coalesce(vote.votes, 0) AS votes",
    )


@tidy
def suggest_statement_categories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Suggest a category for each statement line to reduce manual entry."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    lines_df = materialise(read_statement_lines(warehouse).select("txn_id", "txn_name"))
    return with_vote(lines_df, label_index(warehouse, k)).selectExpr(
        "txn_id",
        "txn_name",
        "vote.label AS suggested_cat",
        "coalesce(vote.votes, 0) AS votes",
    )


def find_training_neighbours(
    df: DataFrame, index: GramIndex, **search_options
) -> DataFrame:
    """Return ``(txn_name, neighbours)`` for each distinct description in ``df`` with neighbours."""
    neighbours_df = index.nearest(df.selectExpr("txn_name AS text"), **search_options)
    return neighbours_df.withColumnRenamed("text", "txn_name")


def with_vote(df: DataFrame, index: GramIndex) -> DataFrame:
    """Add the majority ``vote`` for each row's description, or null if no neighbour has a label."""
    votes_df = find_training_neighbours(df, index).select(
        "txn_name", majority("neighbours.label").alias("vote")
    )
    return lookup_join(df, votes_df, "txn_name", "left")


def with_predictions(ledger_df: DataFrame, index: GramIndex) -> DataFrame:
    """Fill ``txn_cat`` with predictions, marked ``predicted``, leaving ``txn_cat_flag`` unchanged.

    Labelled rows, which are nearly all of the ledger, bypass the join and are not shuffled.
    """
    predictions_df = with_vote(ledger_df.filter(_NEEDS_PREDICTION), index).selectExpr(
        "* EXCEPT (txn_cat, vote)",
        "coalesce(vote.label, txn_cat) AS txn_cat",
        "vote IS NOT NULL AS predicted",
    )
    unchanged_df = ledger_df.filter(f"({_NEEDS_PREDICTION}) IS NOT TRUE").selectExpr(
        "*", "false AS predicted"
    )
    return unchanged_df.unionByName(predictions_df)


def _explode_neighbours(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "txn_name", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "txn_name",
        "place + 1 AS rank_no",
        "neighbour.seq AS train_seq",
        "neighbour.text AS train_name",
        "neighbour.label AS train_cat",
        "neighbour.distance AS edit_distance",
    )
