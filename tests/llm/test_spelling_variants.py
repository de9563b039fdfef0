import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthbook.llm.fm_index import WordIndex
from hearthbook.llm.spelling_variants import (
    group_variants,
    assign_buckets,
    extract_words,
)
from tests.brute_force import edit_distance
from tests.llm.corpus import create_documents_df, rows_of

RESULT_COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def brute_force(counts, min_length=5, min_count=3):
    """Compute the expected variant groups by enumerating every single-character edit."""
    vocab = {
        w: count
        for w, count in counts.items()
        if len(w) >= min_length and count >= min_count
    }
    alphabet = ["", *set("".join(vocab))]
    neighbours, parent = {}, {}
    for word in vocab:
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        candidates = (
            word[:pos] + char + word[pos + skip :] for pos, char, skip in edits
        )
        neighbours[word] = {other for other in candidates if other in vocab} - {word}
        most_frequent = min(
            neighbours[word], key=lambda other: (-vocab[other], other), default=None
        )
        parent[word] = (
            most_frequent
            if most_frequent and vocab[most_frequent] >= 2 * vocab[word]
            else None
        )

    def find_root(word):
        return find_root(parent[word]) if parent[word] else word

    return Counter(
        (w, parent[w], find_root(w), vocab[w], len(neighbours[w]), vocab.get(parent[w]))
        for w in vocab
    )


def create_word_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word STRING, n INT")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS size", "'mine' AS n"
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab\0🍜", min_size=1, max_size=5), min_size=1, max_size=40, unique=True
    )
)
def test_searching_both_halves_finds_each_substitution_and_deletion_once(words):
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    midpoints = index.lengths // 2
    has_first_half = midpoints > 0
    matches = np.hstack(
        [
            index.one_edit(
                word_ids[has_first_half],
                0 * midpoints[has_first_half],
                midpoints[has_first_half],
            ),
            index.one_edit(word_ids, midpoints, index.lengths),
        ]
    )
    assert Counter((words[a], words[b]) for a, b in matches.T) == Counter(
        (a, b)
        for a in words
        for b in words
        if len(a) >= len(b) and edit_distance(a, b) == 1
    )


@pytest.mark.parametrize("least_length, shard_words", [(5, 65_536), (1, 800)])
def test_grouping_matches_brute_force_on_shared_prefixes_chains_and_ties(
    spark, as_on_a_cluster, least_length, shard_words
):
    rng = random.Random(least_length)
    words = ["".join(rng.choices("abé🍜", k=rng.randint(1, 7))) for _ in range(900)]
    words += [
        "overheard" + "".join(rng.choices("abc", k=rng.randint(4, 6)))
        for _ in range(600)
    ]
    counts = {word: rng.choice([1, 3, 3, 4, 6, 6, 12]) for word in words}
    counts |= {"chain" + "x" * step: 3 * 2**step for step in range(9)}
    counts |= {"long" * 400: 8, "long" * 399 + "lung": 4, "ong" + "long" * 399: 5}
    occurrences_df = create_word_occurrences_df(spark, counts | {None: 9, "": 9})
    result_df = group_variants(occurrences_df, least_length, shard_words=shard_words)
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(counts, least_length)


def test_shared_prefix_does_not_skew_buckets(spark):
    vocabulary_df = spark.range(20_000).selectExpr(
        "format_string('alike%05d', id) word", "3L AS n"
    )
    bucket_sizes_df = assign_buckets(vocabulary_df, 500).groupBy("bucket").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 500


def test_extract_words_splits_on_delimiters_and_lowercases_only_ascii(spark):
    rows = [(1, "CAFÉ's naïve×2ŒUF"), (None, "Ok"), (2, None), (3, "")]
    assert rows_of(
        extract_words(create_documents_df(spark, rows, "word")), "doc_id", "word"
    ) == Counter([(1, "cafÉ"), (1, "s"), (1, "naïve×"), (1, "uf"), (None, "ok")])


def test_handles_empty_input(spark):
    assert group_variants(extract_words(create_documents_df(spark, []))).collect() == []
