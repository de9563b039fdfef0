"""Document quality scoring using boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import pack_lists
from hearthbook.llm.batches import flat_map, with_batch_columns
from hearthbook.llm.boosting import Booster, Forest
from hearthbook.llm.frames import bounded_sample
from hearthbook.llm.statistics import features


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    booster: Booster = Booster(),
) -> Forest:
    """Train a forest on the ``quality`` values (0 or 1) in ``labels``, joined on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by id hash, and their features rather than
    their text are collected to the driver. Invalid labels and labels for unknown documents are
    ignored, and a document with multiple labels uses the minimum. With no training examples, the
    model scores every text 0.75.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = flat_map(
        labelled_docs.select("text", "doc_id", "quality"),
        _build_training_examples,
        "features ARRAY<FLOAT>, doc_id LONG, quality INT",
    )
    table = examples.distinct().orderBy("doc_id", "features").limit(max_rows).toArrow()
    feature_matrix = np.array(table["features"].to_numpy().tolist())
    return booster.fit(feature_matrix, table["quality"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full ``text``, which may be any length; null is scored as empty.
    Rows, including duplicates, are processed independently without a shuffle. Other columns are
    preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    scored = with_batch_columns(
        docs, ["text"], lambda texts: [forest.predict(features(texts))], "score DOUBLE"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_training_examples(texts: pa.Array, *others: pa.Array) -> tuple:
    vectors = features(texts)
    return pack_lists(np.full(len(vectors), vectors.shape[1]), vectors.ravel()), *others
