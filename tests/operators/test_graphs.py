import random
from itertools import combinations, product

import pytest

from hearthbook.operators.components import connected_components
from hearthbook.operators.overlap import link_by_three_shared_items
from hearthbook.operators.spelling import link_within_two_edits
from tests.brute_force import (
    find_connected_components,
    generate_descriptions,
    edit_distance,
    apply_random_edits,
)


def pairs(df):
    return [tuple(row) for row in df.collect()]


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(3)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(200)]
    star = [("hub", f"s{n}") for n in range(150)]
    random_edges = [
        (f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)
    ]
    edges = [*chain, *star, *random_edges, *star[:3], ("alone", "alone"), ("", "🍜")]
    edges_df = spark.createDataFrame(edges, "a STRING, b STRING")
    assignments = pairs(connected_components(edges_df))
    components = {
        frozenset(n for n, c in assignments if c == label)
        for label in {c for _, c in assignments}
    }
    assert components == find_connected_components(edges)
    assert len(assignments) == sum(map(len, components))


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(3, 2), (2, 1), (-7, 9)]])
def test_connected_components_handles_numeric_ids_and_empty_graph(spark, edges):
    assignments = pairs(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    )
    components = {
        frozenset(n for n, c in assignments if c == label) for _, label in assignments
    }
    assert components == find_connected_components(edges)


def collect_spelling_edges(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return pairs(link_within_two_edits(df))


@pytest.mark.parametrize("seed", range(3))
def test_spelling_components_match_brute_force(spark, seed):
    texts = sorted(set(generate_descriptions(random.Random(seed), 120, most_edits=5)))
    edges = collect_spelling_edges(spark, texts)
    assert all(edit_distance(a, b) <= 2 for a, b in edges)
    brute_force_edges = [
        (a, b) for a, b in combinations(texts, 2) if edit_distance(a, b) <= 2
    ]
    assert find_connected_components(edges) == find_connected_components(
        brute_force_edges
    )


def test_links_isolated_pairs_for_every_combination_of_two_edits(spark):
    # Each pair has its own alphabet, so no third text can add a branch point or a transitive link.
    rng = random.Random(11)
    cases = []
    for i in range(400):
        alphabet = chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i)
        text = "".join(rng.choices(alphabet, k=rng.randint(6, 9)))
        cases.append((text, apply_random_edits(rng, text, rng.randint(1, 3), alphabet)))
    edges = collect_spelling_edges(spark, {text for case in cases for text in case})
    assert find_connected_components(edges) == find_connected_components(
        c for c in cases if edit_distance(*c) <= 2
    )


def test_short_texts_are_all_within_two_edits(spark):
    texts = ["", "a", "xy", "🍜é"]
    assert find_connected_components(
        collect_spelling_edges(spark, [*texts, "klmno"])
    ) == {frozenset(texts)}


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    texts = [f"STORE #{a}{b}" for a, b in product("0123456789ABCDEFGHIJ", repeat=2)]
    edges = set(collect_spelling_edges(spark, texts))
    assert find_connected_components(edges) == {frozenset(texts)}
    assert len(edges) < 10 * len(texts)


def collect_overlap_edges(spark, item_sets):
    rows = [(set_id, item) for set_id, items in item_sets.items() for item in items]
    return pairs(
        link_by_three_shared_items(
            spark.createDataFrame(rows, "holder STRING, item INT")
        )
    )


@pytest.mark.parametrize("seed", range(3))
def test_overlap_components_match_brute_force(spark, seed):
    # Small sets are matched on item triples, large sets by counting shared items.
    rng = random.Random(seed)
    item_sets = {
        f"small{n}": set(rng.sample(range(45), rng.randint(1, 5))) for n in range(150)
    }
    item_sets |= {f"large{n}": set(rng.sample(range(30, 700), 25)) for n in range(25)}
    brute_force_edges = [
        (a, b)
        for a, b in combinations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 3
    ]
    assert len(find_connected_components(brute_force_edges)) > 3
    assert find_connected_components(
        collect_overlap_edges(spark, item_sets)
    ) == find_connected_components(brute_force_edges)


def test_links_duplicate_sets_once_and_ignores_two_item_overlaps(spark):
    duplicate_sets = {f"copy{n}": range(10) for n in range(200)}
    low_overlap_sets = {f"other{n}": [100, 101, 1000 + n] for n in range(200)}
    edges = collect_overlap_edges(spark, duplicate_sets | low_overlap_sets)
    assert find_connected_components(edges) == {frozenset(duplicate_sets)}
    assert len(edges) == len(duplicate_sets) - 1
