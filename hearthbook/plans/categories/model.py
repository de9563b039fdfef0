"""A persisted n-gram classifier, for when nearest-neighbour search is too expensive.

Each word unigram and bigram votes for the labels it occurred with, in proportion to frequency.
Votes are weighted by the feature's purity and support. The model is a table, so training is an
aggregation, scoring is a join, and the vocabulary never has to fit on a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio
from hearthbook.functions.text import description_words
from hearthbook.operators.joins import lookup_join
from hearthbook.plans.categories.evaluate import HAS_TRUE_LABEL, exclude_training_rows
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, TRAINING_LABELS, Table

CATEGORY_MODEL = Table(
    "category_model", {"feature": "STRING", "txn_cat": "STRING", "weight": "BIGINT"}
)

# Weights are stored as integer millionths so that sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000

# The empty feature holds the class prior, the fallback when no other feature matches.
_PRIOR_FEATURE = ""


def train_category_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the category model on description n-grams, save it, and score the ledger with it."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse.replace(CATEGORY_MODEL, fit(warehouse.read(TRAINING_LABELS)))
    return score_categories(spark, data_dir, warehouse.work_dir)


def score_categories(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Score the ledger rows outside the training set with the saved model.

    Accuracy on the confirmed subset is saved as ``category_model_accuracy``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    if not warehouse.folders(CATEGORY_MODEL.name):
        raise FileNotFoundError(f"No category model has been trained in {work_dir}")
    unseen_df = exclude_training_rows(
        warehouse.read(LEDGER), warehouse.read(TRAINING_LABELS)
    )
    output_cols = ["seq", "txn_id", "txn_name", "predicted_cat", "confidence"]
    scores_df = warehouse.save(
        "category_scores",
        score(unseen_df, warehouse.read(CATEGORY_MODEL)).select(
            *output_cols, "txn_cat", "txn_cat_flag"
        ),
    )
    metrics_df = scores_df.filter(HAS_TRUE_LABEL).selectExpr(
        "count(*) AS tested", "count_if(predicted_cat = txn_cat) AS correct"
    )
    warehouse.save(
        "category_model_accuracy",
        metrics_df.withColumn("accuracy", safe_ratio("correct", "tested")),
    )
    return scores_df.select(*output_cols)


def fit(training_df: DataFrame) -> DataFrame:
    """Compute a weight per feature and label from the rows with a description and a label."""
    labelled_df = training_df.filter("txn_name IS NOT NULL AND txn_cat != ''")
    counts_df = labelled_df.groupBy("txn_name", "txn_cat").count()
    feature_counts_df = (
        _extract_features(counts_df)
        .unionByName(counts_df.withColumn("feature", F.lit(_PRIOR_FEATURE)))
        .groupBy("feature", "txn_cat")
        .agg(F.expr("sum(count) AS seen"))
    )
    feature_stats_df = feature_counts_df.groupBy("feature").agg(
        F.expr("sum(seen) AS support"), F.expr("max(seen) / sum(seen) AS purity")
    )
    strength = "purity * purity * support / (support + 2)"
    return feature_counts_df.join(feature_stats_df, "feature").selectExpr(
        "feature",
        "txn_cat",
        f"ceil({_WEIGHT_SCALE} * {strength} * seen / support) AS weight",
    )


def score(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the highest-weighted label, and its share of the total weight as ``confidence``."""
    prediction = F.struct(
        F.expr("min_by(txn_cat, (-weight, txn_cat)) AS predicted_cat"),
        safe_ratio("max(weight)", "sum(weight)").alias("confidence"),
    )
    predictions_df = (
        lookup_join(
            _extract_features(df.select("txn_name").distinct()), model_df, "feature"
        )
        .groupBy("txn_name", "txn_cat")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("txn_name")
        .agg(prediction.alias("verdict"))
    )
    prior = model_df.filter(F.col("feature") == _PRIOR_FEATURE).agg(prediction).scalar()
    prediction_or_prior = F.coalesce(
        "verdict", F.when(F.col("txn_name").isNotNull(), prior)
    )
    scored_df = lookup_join(df, predictions_df, "txn_name", "left").withColumn(
        "verdict", prediction_or_prior
    )
    return scored_df.selectExpr("* EXCEPT (verdict)", "verdict.*")


def _extract_features(df: DataFrame) -> DataFrame:
    bigrams = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    features = f"array_except(array_compact(concat(words, {bigrams})), array('{_PRIOR_FEATURE}'))"
    return df.withColumn("words", description_words("txn_name")).selectExpr(
        "* EXCEPT (words)", f"explode({features}) AS feature"
    )
