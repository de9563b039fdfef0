"""An interpolated, modified Kneser-Ney model per language (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so no word is out of vocabulary. Spark counts every n-gram in the
corpus without pruning. For scoring, the most frequent n-grams are broadcast as sorted hash arrays
and the rest are joined to the model table, so the broadcast size does not affect scores.

An n-gram is encoded as an integer: a sentinel bit, then its bytes. Its context is ``gram >> 8``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hearthbook.llm import arrays
from hearthbook.llm.batches import count_keys
from hearthbook.operators.joins import lookup_join, salted_lookup_join
from hearthbook.session import materialise, tidy

# Schema of a text's partial score from the broadcast model; ``with_perplexity`` completes it.
PARTIAL_SCORE = (
    "n_grams LONG, log_prob DOUBLE, missing ARRAY<STRUCT<gram: LONG, times: LONG>>"
)

# Start padding and end-of-text marker. This byte never occurs in valid UTF-8.
_BOUNDARY = 0xFF
_ALPHABET = 256
_MAX_ORDER = 6

# Keys store the batch-local language index in the bits above the n-gram.
_LANGUAGE_SHIFT = 8 * _MAX_ORDER + 1

# Fallback discounts for counts of 1, 2 and 3+, when there are too few rare n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@tidy
def count_model(
    docs: DataFrame,
    order: int = 5,
    learns_from: Callable[[pa.Array], np.ndarray] | None = None,
) -> DataFrame:
    """Train a model on the ``text`` and ``lang`` columns, treating nulls as empty strings.

    Returns one row per language and n-gram of each length up to ``order``: ``lang``, ``n``,
    ``gram``, ``count``, the conditional ``probability`` of the last byte, the ``backoff`` weight of
    the context, and the lower-order probability ``shorter``. ``left_out`` is the leave-one-out
    probability, computed with the n-gram's count reduced by one.

    ``learns_from`` returns a mask selecting the training texts in a batch; by default all are used.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {_MAX_ORDER}")
    texts = docs.select("text", F.col("lang").cast("string"))
    counts = count_keys(
        texts, partial(_count, order, learns_from), "lang STRING, gram LONG"
    )
    top_order_counts = materialise(counts)
    discounted = materialise(
        _apply_discounts(
            materialise(_with_continuation_counts(top_order_counts, order))
        )
    )
    # Leaving out a singleton n-gram also decrements the continuation count of its suffix.
    interpolated_cols = {
        "probability": F.expr("share + backoff * shorter"),
        "left_out": F.expr(
            "less.share + less.backoff * if(count = 1, shorter_left_out, shorter)"
        ),
    }
    uniform_cols = dict.fromkeys(("shorter", "shorter_left_out"), F.lit(1 / _ALPHABET))
    levels = [
        discounted.filter("n = 1")
        .withColumns(uniform_cols)
        .withColumns(interpolated_cols)
    ]
    for n in range(2, order + 1):
        lower_order = (
            levels[-1]
            .select("lang", "gram", *interpolated_cols)
            .toDF("lang", "suffix", *uniform_cols)
        )
        level = discounted.filter(f"n = {n}").withColumn(
            "suffix", F.expr(_suffix_sql(n - 1))
        )
        level = level.join(lower_order, ["lang", "suffix"]).drop("suffix")
        levels.append(level.withColumns(interpolated_cols))
    model = reduce(DataFrame.unionByName, levels)
    return materialise(model.drop("share", "less", "shorter_left_out"))


def to_leave_one_out_model(model: DataFrame, order: int) -> DataFrame:
    """Return the model with leave-one-out probabilities, for scoring its own training texts.

    Otherwise each n-gram contributes to its own probability, making unique gibberish look likely.
    """
    return model.withColumn(
        "probability", F.expr(f"if(n = {order}, left_out, probability)")
    )


@dataclass(frozen=True)
class HashedNgramModel:
    """Log probabilities of n-grams of one ``order``, sorted by the hash of language and n-gram."""

    order: int
    hashes: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def broadcast(cls, entries: DataFrame, order: int) -> Broadcast:
        """Collect and broadcast ``entries``, a bounded subset of the highest-order n-grams."""
        table = entries.selectExpr(
            "lang", "gram", "ln(probability) AS log_prob"
        ).toArrow()
        languages = table["lang"].combine_chunks().dictionary_encode()
        hashes = _hash_ngrams(
            languages.dictionary, languages.indices.to_numpy(), table["gram"].to_numpy()
        )
        sort_indices = np.argsort(hashes)
        # Append a sentinel that matches no n-gram, so binary searches always stay in bounds.
        hashes = np.append(hashes[sort_indices], np.uint64(2**64 - 1))
        log_probs = np.append(table["log_prob"].to_numpy()[sort_indices], 0.0)
        return entries.sparkSession.sparkContext.broadcast(
            cls(order, hashes, log_probs)
        )

    def score(self, texts: pa.Array, languages: pa.Array) -> tuple:
        """Return the ``PARTIAL_SCORE`` columns, summing matched n-grams and listing the rest."""
        lang_names, keys, counts = _extract_keyed_ngrams(self.order, texts, languages)
        encoded = pa.array(keys).dictionary_encode()
        lang_indices, ngrams = _split_keys(encoded.dictionary.to_numpy())
        hashes = _hash_ngrams(lang_names, lang_indices, ngrams)
        positions = np.searchsorted(self.hashes, hashes)
        found = self.hashes[positions] == hashes
        codes = encoded.indices.to_numpy()
        offsets = arrays.lengths_to_offsets(counts)
        log_probs = arrays.row_sums(
            np.where(found, self.log_probs[positions], 0).take(codes), offsets
        )

        missing_indices = np.flatnonzero(~found.take(codes))
        text_indices = np.searchsorted(offsets, missing_indices, "right") - 1
        pairs, pair_counts = np.unique(
            text_indices << 32 | codes[missing_indices], return_counts=True
        )
        missing = arrays.pack_structs(
            gram=ngrams[pairs & 0xFFFFFFFF], times=pair_counts
        )
        missing_per_text = np.bincount(pairs >> 32, minlength=len(texts))
        return counts, log_probs, arrays.pack_lists(missing_per_text, missing)


def with_perplexity(scored: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Replace the ``PARTIAL_SCORE`` columns with per-byte ``perplexity``. Requires ``lang``.

    An n-gram's log probability is a sum over its suffixes: each known context adds its backoff
    weight, and each known suffix adds its gain over backing off. A single join therefore handles
    both seen and unseen n-grams. The join is salted because the shortest suffixes are hot keys.
    """
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()))
    missing = scored.selectExpr("row", "coalesce(lang, '') AS lang", "inline(missing)")
    gain_terms = model.selectExpr(
        "lang", "gram AS part", "ln(probability / backoff / shorter) AS term"
    )
    backoff_terms = model.selectExpr(
        "lang", "-shiftright(gram, 8) AS part", "ln(backoff) AS term"
    )
    suffixes = [_suffix_sql(n) for n in range(1, order + 1)]
    join_keys_sql = ", ".join(
        [*suffixes, *(f"-shiftright({suffix}, 8)" for suffix in suffixes)]
    )
    distinct_missing = materialise(missing.select("lang", "gram").distinct())
    log_probs = (
        salted_lookup_join(
            distinct_missing.selectExpr(
                "lang", "gram", f"explode(array({join_keys_sql})) AS part"
            ),
            gain_terms.union(backoff_terms.distinct()),
            ["lang", "part"],
            "left",
            spread_by=["gram"],
        )
        .groupBy("lang", "gram")
        .agg((F.expr("coalesce(sum(term), 0)") - math.log(_ALPHABET)).alias("log_prob"))
    )
    missing_scores = (
        lookup_join(missing, log_probs, ["lang", "gram"])
        .groupBy("row")
        .agg(F.expr("sum(times * log_prob) AS rest"))
    )
    return (
        scored.join(missing_scores, "row", "left")
        .withColumn(
            "perplexity", F.expr("exp(-(log_prob + coalesce(rest, 0)) / n_grams)")
        )
        .drop("row", "rest", "n_grams", "log_prob", "missing")
    )


def _suffix_sql(n: int | str) -> str:
    """Return a SQL expression encoding the last ``n`` bytes of ``gram`` as an n-gram."""
    sentinel_bit = f"shiftleft(1L, 8 * ({n}))"
    return f"(gram & ({sentinel_bit} - 1) | {sentinel_bit})"


def _with_continuation_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding bytes)."""
    higher_order = (
        top_order_counts.selectExpr(
            "lang", "gram", f"explode(sequence(1, {order})) AS n"
        )
        .filter("n > 1")
        .selectExpr("lang", "n", f"{_suffix_sql('n')} AS gram")
        .distinct()
    )
    lower_order = higher_order.selectExpr(
        "lang", "n - 1 AS n", f"{_suffix_sql('n - 1')} AS gram"
    )
    continuation_counts = lower_order.groupBy("lang", "n", "gram").count()
    return continuation_counts.unionByName(
        top_order_counts.withColumn("n", F.lit(order))
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and its context's ``backoff`` weight.

    The ``less`` struct holds both values recomputed with the count reduced by one.
    """
    counts_of_counts = (
        F.count_if(F.col("count") == k).alias(f"t{k}") for k in range(1, 5)
    )
    estimates = (
        f"{k} - {k + 1} * try_divide(t1, t1 + 2 * t2) * try_divide(t{k + 1}, t{k})"
        for k in range(1, 4)
    )
    is_valid = F.expr("least(t1, t2, t3, t4) > 0 AND array_min(discounts) > 0")
    defaults = F.lit(list(_DEFAULT_DISCOUNTS))
    discounts = (
        counts.groupBy("lang", "n")
        .agg(*counts_of_counts)
        .withColumn("discounts", F.array(*map(F.expr, estimates)))
        .select(
            "lang",
            "n",
            F.when(is_valid, F.col("discounts")).otherwise(defaults).alias("cuts"),
        )
    )
    # A context has at most one row per byte value, so window partitions stay small.
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    discount = F.expr("cuts[int(least(count, 3)) - 1]")
    with_totals = lookup_join(counts, discounts, ["lang", "n"]).withColumns(
        {
            "cut": discount,
            "lesser_cut": F.expr("if(count = 1, 0, cuts[int(least(count, 4)) - 2])"),
            "total": F.sum("count").over(context_window),
            "freed": F.sum(discount).over(context_window),
        }
    )
    return with_totals.selectExpr(
        *counts.columns,
        "(count - cut) / total AS share",
        "freed / total AS backoff",
        """struct(
            if(total = 1, 0, (count - 1 - lesser_cut) / (total - 1)) AS share,
            if(total = 1, 1, (freed - cut + lesser_cut) / (total - 1)) AS backoff
        ) AS less""",
    )


def _extract_keyed_ngrams(
    order: int, texts: pa.Array, languages: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct languages, (language index, n-gram) keys and n-gram count per text."""
    data, offsets = arrays.unpack_bytes(texts)
    counts = np.diff(offsets) + 1
    padded = np.insert(data, np.repeat(offsets, 8), _BOUNDARY)
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    starts = (offsets[:-1] + 8 * np.arange(len(counts)) + 1).tolist()
    ngrams = [
        byte_windows[start : start + count]
        for start, count in zip(starts, counts.tolist())
    ]
    keys = np.concatenate(ngrams, dtype=np.int64)
    encoded = languages.fill_null("").dictionary_encode()
    key_prefixes = (
        encoded.indices.to_numpy().astype(np.int64) << _LANGUAGE_SHIFT | 1 << 8 * order
    )
    keys &= (1 << 8 * order) - 1
    keys |= np.repeat(key_prefixes, counts)
    return encoded.dictionary, keys, counts


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _LANGUAGE_SHIFT, keys & (1 << _LANGUAGE_SHIFT) - 1


def _count(
    order: int, learns_from: Callable | None, texts: pa.Array, languages: pa.Array
) -> tuple:
    if learns_from:
        training_mask = learns_from(texts)
        texts = texts.filter(training_mask)
        languages = languages.filter(training_mask)
    if not len(texts):
        return [], [], []
    lang_names, keys, _ = _extract_keyed_ngrams(order, texts, languages)
    distinct_keys, counts = pc.value_counts(keys).flatten()
    lang_indices, ngrams = _split_keys(distinct_keys.to_numpy())
    return lang_names.take(lang_indices), ngrams, counts


def _hash_ngrams(
    lang_names: pa.Array, lang_indices: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    salts = np.array(
        [xxh3_64_intdigest(name.encode()) for name in lang_names.to_pylist()], np.uint64
    )
    return arrays.mix64(ngrams.view(np.uint64) + salts[lang_indices])
