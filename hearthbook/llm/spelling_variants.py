"""Group spelling variants under their most common form, using FM-index search schemes.

A single edit falls in one half of a word and leaves the other half intact (Kucherov et al., 2016).
This determines both the partitioning and the search strategy:

1. Words that share a half and differ in length by at most one character form a bucket. Oversized
   buckets are split again, so each fits in a task no matter how similar the words are.
2. Spark partitions the words into shards by bucket. Each shard builds a bidirectional FM-index of
   its words, matches the shared half exactly, and extends across the other half with one error.
3. Every pair at edit distance 1 is found in exactly one bucket, so a shard emits only a count and
   the best neighbour per word, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.fm_index import WordIndex
from hearthbook.llm.frames import ascii_lower
from hearthbook.operators.joins import lookup_join, salted_lookup_join
from hearthbook.operators.keyed import union_all
from hearthbook.session import (
    materialise,
    materialise_with_count,
    distribute_package,
    get_parallelism,
    tidy,
)

# A run of ASCII and Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_SEARCH_BATCH_SIZE = 8192

# A bucket covers pairs whose longer word has ``size`` characters and whose edit falls in
# ``[first, stop)``. Its words share the prefix and suffix outside that range.
_BUCKET = "xxhash64(size, first, stop, left(word, first), right(word, size - stop))"


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in the full ``text``, with A-Z lower-cased."""
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    return docs.select("doc_id", matches.alias("word")).withColumn(
        "word", ascii_lower(F.col("word"))
    )


@tidy
def group_variants(
    occurrences: DataFrame,
    least_length: int = 5,
    least_count: int = 3,
    dominance: float = 2,
    shard_words: int = 65_536,
) -> DataFrame:
    """Map each word to its most likely canonical spelling.

    ``occurrences`` has one row per occurrence of a ``word``. The result has one row per word with
    at least ``least_length`` code points and at least ``least_count`` occurrences:

    - ``n``: its frequency. ``n_near``: the number of qualifying words at edit distance 1 (one code
      point inserted, deleted or substituted).
    - ``form`` and ``form_n``: the most frequent neighbour and its frequency, if that is at least
      ``dominance`` times ``n``; otherwise null. Ties go to the smallest word by code point.
    - ``root``: the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, and words may have any length and alphabet. Duplicate rows are
    all counted, other columns are ignored, and empty input gives empty output. ``shard_words``
    controls the index size per task and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must have more uses than its variant, or forms could circle"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= max(least_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary, vocabulary_size = materialise_with_count(
        word_counts.filter(F.col("n") >= least_count)
    )
    best_neighbour = "min(if(near IS NULL, NULL, struct(-near_n AS fewer, near)))"
    is_dominant = f"-best.fewer >= {dominance} * n"
    words = materialise(
        union_all(
            [vocabulary, _find_neighbours(vocabulary, vocabulary_size, shard_words)]
        )
        .groupBy("word", "n")
        .agg(
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr(f"{best_neighbour} AS best"),
        )
        .selectExpr(
            "* EXCEPT (best)",
            f"if({is_dominant}, best.near, NULL) AS form",
            f"if({is_dominant}, -best.fewer, NULL) AS form_n",
        )
    )
    variants = words.filter("form IS NOT NULL")
    variants_with_roots = lookup_join(
        variants, _resolve_roots(variants), "form", "left"
    )
    return union_all([variants_with_roots, words.filter("form IS NULL")]).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def assign_buckets(vocabulary: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return one row per word and ``bucket``, as both the longer and the shorter word of a pair.

    A bucket holds at most ``max_bucket_size`` words, unless they differ at only one position, in
    which case the alphabet bounds its size.
    """
    sizes = "explode(array(length(word), length(word) + 1)) AS size"
    pending = vocabulary.selectExpr("*", sizes).selectExpr(
        "*", "0 AS first", "size AS stop"
    )
    assigned = []
    while True:
        members = _split_buckets(pending)
        counts = members.filter("stop - first > 1").groupBy("bucket").count()
        oversized, n_oversized = materialise_with_count(
            counts.filter(f"count > {max_bucket_size}")
        )
        if not n_oversized:
            return union_all([*assigned, members])
        flagged = materialise(
            salted_lookup_join(members, oversized, "bucket", "left", ["word"])
        )
        assigned.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")


def _split_buckets(members: DataFrame) -> DataFrame:
    midpoint = "shiftright(first + stop, 1)"
    halves = f"inline(array(struct(first, {midpoint} AS stop), struct({midpoint} AS first, stop)))"
    return (
        members.selectExpr("word", "n", "size", halves)
        .filter("first < stop")
        .withColumn("bucket", F.expr(_BUCKET))
    )


def _find_neighbours(
    vocabulary: DataFrame, vocabulary_size: int, shard_words: int
) -> DataFrame:
    """Return ``n_near`` and the top neighbour (``near``, ``near_n``) per shard and word."""
    spark = vocabulary.sparkSession
    distribute_package(spark)
    # Each word starts in four buckets: two sizes, with two halves each.
    n_shards = max(math.ceil(4 * vocabulary_size / shard_words), get_parallelism(spark))
    return (
        assign_buckets(vocabulary, max(shard_words // 8, 1))
        .repartitionById(n_shards, F.pmod("bucket", F.lit(n_shards)).cast("int"))
        .drop("bucket")
        .mapInArrow(
            _search_shard, "word STRING, n LONG, n_near LONG, near STRING, near_n LONG"
        )
    )


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    members = pa.Table.from_batches(non_empty_batches)
    sort_keys = [("n", "descending"), ("word", "ascending")]
    words = members.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by(sort_keys).combine_chunks()
    index = WordIndex(words["word"].to_pylist())

    queries = members.filter(pc.equal(pc.utf8_length(members["word"]), members["size"]))
    queries = queries.set_column(0, "word", pc.index_in(queries["word"], words["word"]))
    n_near = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    for chunk in queries.combine_chunks().to_batches(_SEARCH_BATCH_SIZE):
        pairs = index.one_edit(
            *(chunk[name].to_numpy() for name in ("word", "first", "stop"))
        )
        # Insertions need no search of their own: each is a deletion with the pair reversed.
        is_deletion = index.lengths[pairs[0]] > index.lengths[pairs[1]]
        word_ids, neighbour_ids = np.hstack([pairs, pairs[::-1, is_deletion]])
        n_near += np.bincount(word_ids, minlength=len(words))
        np.minimum.at(best_ids, word_ids, neighbour_ids)

    matched = np.flatnonzero(n_near)
    columns = [
        *words.take(matched).columns,
        n_near[matched],
        *words.take(best_ids[matched]).columns,
    ]
    yield from pa.table(columns, ["word", "n", "n_near", "near", "near_n"]).to_batches()


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that is itself a variant, using pointer jumping."""
    links = variants.selectExpr("word AS form", "form AS root")
    links, n_active = materialise_with_count(
        links.join(variants.select("form"), "form", "left_semi")
    )
    while n_active:
        next_hops = links.selectExpr("form AS root", "root AS further")
        joined = salted_lookup_join(links, next_hops, "root", "left", ["form"])
        joined, n_active = materialise_with_count(joined, "further IS NOT NULL")
        links = joined.selectExpr("form", "coalesce(further, root) AS root")
    return links
