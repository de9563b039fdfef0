import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.jaccard import drop_near_duplicates, jaccard_components
from hearthbook.llm.set_relations import Threshold, Tile, find_spanning_edges
from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    create_documents_df,
    apply_word_edits,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)


def find_similar_pairs(sets, percent):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a
        and 100 * (overlap := len(set_a & set_b))
        >= percent * (len(set_a) + len(set_b) - overlap)
    ]


def brute_force(rows, shingle_size, percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    sets = [get_shingles(text) for _, text in rows]
    eligible_sets = [
        set() if row[0] is None else shingles for row, shingles in zip(rows, sets)
    ]
    labels = [doc_id for doc_id, _ in rows]
    for component in find_connected_components(
        find_similar_pairs(eligible_sets, percent)
    ):
        for member in component:
            labels[member] = min(rows[i][0] for i in component)
    return Counter(
        (row[0], len(shingles), label)
        for row, shingles, label in zip(rows, sets, labels)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 15), max_size=5), min_size=1, max_size=12),
    st.sampled_from([30, 60, 75, 85, 100]),
)
def test_tile_components_match_all_pairs_comparison(changes, percent):
    sets = [set(range(8)) ^ change for change in changes]
    doc_freq = Counter(token for token_set in sets for token in token_set)
    rarest_first = [
        token for token in sorted(doc_freq, key=doc_freq.get) if doc_freq[token] > 1
    ]
    shared_tokens = [
        [token for token in rarest_first if token in token_set] for token_set in sets
    ]
    sizes = np.array(list(map(len, sets)))
    tokens = pa.array(shared_tokens, pa.list_(pa.int64()))
    tile = Tile(sizes, tokens, Threshold.of(percent / 100))
    expected = find_similar_pairs(sets, percent)
    assert all(b in tile.candidates(a) and a in tile.candidates(b) for a, b in expected)
    edges = find_spanning_edges(tile, np.arange(len(sets)))
    assert find_connected_components(edges) == find_connected_components(expected)
    assert len(edges) < len(sets)


@pytest.mark.parametrize(
    ("shingle", "percent", "tile_sets"), [(4, 85, 512), (5, 80, 8), (1, 70, 3)]
)
def test_matches_brute_force_on_chains_dense_clusters_and_edge_cases(
    spark, shingle, percent, tile_sets
):
    rng = random.Random(shingle)
    base = generate_words(rng, 120)
    footer = generate_words(rng, 60)
    long_doc = generate_words(rng, 20_000)
    texts = [apply_word_edits(rng, base, rng.randrange(7)) for _ in range(120)]
    texts += [generate_words(rng, rng.randrange(25)) + footer for _ in range(60)]
    texts += [rng.choices("abc", k=rng.randrange(1, 300)) for _ in range(60)]
    texts += [
        long_doc,
        apply_word_edits(rng, long_doc, 50),
        *[base] * 20,
        generate_words(rng, 100),
    ]
    for _ in range(25):
        texts.append(apply_word_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    rows = build_rows_with_edge_cases(map(" ".join, texts))
    docs = create_documents_df(spark, rows, "row", "signature", "component_id")
    result = jaccard_components(docs, shingle, percent / 100, tile_sets)
    expected = brute_force(rows, shingle, percent)
    assert rows_of(result, "doc_id", "n_shingles", "component_id") == expected


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    rows = [(7, "a b c d e"), (3, "A B C D"), (9, "a b c"), (9, "a b c")]
    rows += [(1, ""), (2, ""), (4, None)]
    result = drop_near_duplicates(
        create_documents_df(spark, rows, "text_key"), shingle=1, similarity=0.8
    )
    assert rows_of(result, "doc_id", "text_key") == Counter(
        (n, "mine") for n in (1, 2, 3, 4, 9)
    )


def test_empty_input(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []
