"""Filter documents using count-based heuristics and per-language perplexity bounds."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.batches import with_batch_columns
from hearthbook.llm.frames import select_most_frequent
from hearthbook.llm.kneser_ney import (
    PARTIAL_SCORE,
    HashedNgramModel,
    count_model,
    to_leave_one_out_model,
    with_perplexity,
)
from hearthbook.llm.statistics import BASE_COUNTS_SCHEMA, compute_base_counts, is_prose
from hearthbook.llm.words import Words
from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise, tidy

_ORDER = 5

# Round log perplexity to this many decimals to bound the size of the quartile histogram.
_DECIMALS = 3

# Minimum interquartile range, so that heavy duplication cannot collapse a band to zero width.
_MIN_SPREAD = 0.05


@tidy
def apply_quality_rules(
    docs: DataFrame,
    model: DataFrame | None = None,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    fence: float = 3.0,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Evaluate the quality rules for each row. Requires ``doc_id``, ``text`` and ``lang`` columns.

    Words are split on ASCII whitespace. The result contains ``doc_id``, ``lang`` and:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      in trigrams that occur at least twice in the text).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``perplexity`` under ``model``, the output of ``count_model``. By default a 5-gram model is
      trained on all prose in ``docs``, excluding symbol-heavy and uppercase texts so that it does
      not learn from noise. Each n-gram is then scored with leave-one-out counts. Up to
      ``max_broadcast_rows`` n-grams are broadcast as arrays; this limit does not affect scores.
    - ``lower_band`` and ``upper_band``: ``fence`` interquartile ranges beyond the quartiles of log
      perplexity, over the language's prose that passes the base rules; null if there is none.
    - ``kept``: the base rules pass and the perplexity is not outside the inclusive bounds.

    A null text or language is treated as empty, and text length is unlimited. Returns one row per
    input row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    docs = docs.selectExpr("doc_id", "text", "coalesce(string(lang), '') AS lang")
    if model is None:
        prose_model = count_model(
            docs, _ORDER, learns_from=lambda texts: is_prose(Words(texts))
        )
        model = to_leave_one_out_model(prose_model, _ORDER)
    order = model.agg(F.max("n")).first()[0] or 1
    top_ngrams = select_most_frequent(
        model.filter(f"n = {order}"), "count", max_broadcast_rows
    )
    compute_metrics = partial(
        _compute_quality_metrics, HashedNgramModel.broadcast(top_ngrams, order)
    )
    metrics_schema = f"{BASE_COUNTS_SCHEMA}, is_prose BOOLEAN, {PARTIAL_SCORE}"
    metrics = with_batch_columns(
        docs, ["text", "lang"], compute_metrics, metrics_schema
    )
    failed_expr = f"n_words < {least_words} OR 100 * n_repeat_words > {most_repeated_percent} * n_words"
    scored = with_perplexity(metrics.drop("text"), model, order)
    scored = materialise(scored.withColumn("base_failed", F.expr(failed_expr)))
    bounds = materialise(
        _compute_outlier_bounds(scored.filter("is_prose AND NOT base_failed"), fence)
    )
    return lookup_join(scored, bounds, "lang", "left").selectExpr(
        *scored.drop("lang", "perplexity", "is_prose").columns,
        "NOT base_failed AND nvl(perplexity BETWEEN lower_band AND upper_band, true) AS kept",
        "lang",
        "perplexity",
        "lower_band",
        "upper_band",
    )


def _compute_quality_metrics(
    common: Broadcast, texts: pa.Array, languages: pa.Array
) -> tuple:
    words = Words(texts)
    return (
        *compute_base_counts(words),
        is_prose(words),
        *common.value.score(texts, languages),
    )


def _compute_outlier_bounds(scored: DataFrame, fence: float) -> DataFrame:
    quartiles = F.percentile(F.round(F.ln("perplexity"), _DECIMALS), [0.25, 0.75])
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = fence * F.greatest(q3 - q1, F.lit(_MIN_SPREAD))
    lower = F.exp(q1 - margin).alias("lower_band")
    upper = F.exp(q3 + margin).alias("upper_band")
    return (
        scored.groupBy("lang")
        .agg(quartiles.alias("quartiles"))
        .select("lang", lower, upper)
    )
