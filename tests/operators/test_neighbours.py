import random

import pytest

from hearthbook.operators.neighbours import IndexShape, find_nearest_examples
from tests.brute_force import generate_descriptions, edit_distance

ONE_BLOCK = IndexShape()
MANY_BANDS = IndexShape(block_size=8, queries_per_task=16)
TINY_BLOCKS = IndexShape(block_size=2, queries_per_task=24)
parametrize_shapes = pytest.mark.parametrize(
    "shape",
    [ONE_BLOCK, MANY_BANDS, TINY_BLOCKS],
    ids=["one block", "many bands", "tiny blocks"],
)

QUERY_SCHEMA = "text STRING, scope STRING, origin STRING"
EXAMPLE_SCHEMA = f"{QUERY_SCHEMA}, seq BIGINT, label STRING"


def sample(scopes=("",), origins=(None,)):
    rng = random.Random(7)
    texts = [*generate_descriptions(rng, 150), *["CAFE 12"] * 75, None]
    seqs = rng.sample(range(-500, 500), len(texts))
    examples = [
        (
            text,
            rng.choice(scopes),
            rng.choice(origins),
            seq,
            rng.choice(["a", "", None]),
        )
        for text, seq in zip(texts, seqs)
    ]
    query_texts = [
        *generate_descriptions(rng, 60),
        "nothing like the others",
        "\U0010ffff",
        "CAFE 12",
        None,
    ]
    return [
        (text, rng.choice(scopes), rng.choice(origins)) for text in query_texts
    ], examples


def collect_neighbours(spark, queries, examples, k, **options):
    dfs = spark.createDataFrame(queries, QUERY_SCHEMA), spark.createDataFrame(
        examples, EXAMPLE_SCHEMA
    )
    result_df = find_nearest_examples(*dfs, k, **options)
    return {
        tuple(row[:3]): [tuple(n) for n in row.neighbours]
        for row in result_df.collect()
    }


def brute_force_neighbours(queries, examples, k, max_distance=10**6):
    expected = {}
    for text, scope, origin in queries:
        ranked = sorted(
            (edit_distance(text, example_text), seq, example_text, label)
            for example_text, example_scope, example_origin, seq, label in examples
            if None not in (text, example_text)
            and example_scope == scope
            and (origin is None or origin != example_origin)
        )
        if nearest := [entry for entry in ranked[:k] if entry[0] <= max_distance]:
            expected[text, scope, origin] = nearest
    return expected


@parametrize_shapes
@pytest.mark.parametrize("k, max_distance", [(3, None), (10, None), (5, 2)])
def test_nearest_neighbours_match_brute_force(spark, shape, k, max_distance):
    queries, examples = sample()
    options = {} if max_distance is None else {"max_distance": max_distance}
    actual = collect_neighbours(spark, queries, examples, k, shape=shape, **options)
    assert actual == brute_force_neighbours(queries, examples, k, **options)


@parametrize_shapes
def test_searches_within_scope_and_excludes_same_origin(spark, shape):
    queries, examples = sample(["big"] * 8 + ["small"], ["hot"] * 6 + ["x", "y", None])
    queries.append(("CAFE 12", "without examples", None))
    actual = collect_neighbours(spark, queries, examples, 4, shape=shape)
    assert actual == brute_force_neighbours(queries, examples, 4)


def test_approximate_search_returns_correct_distances_and_finds_exact_matches(spark):
    queries, examples = sample()
    actual = collect_neighbours(
        spark, queries, examples, 4, max_distance=5, any_tie=True, shape=MANY_BANDS
    )
    candidates = brute_force_neighbours(queries, examples, len(examples), 5)
    assert all(
        set(nearest) <= set(candidates[query]) for query, nearest in actual.items()
    )
    assert all(
        actual[query][0][0] == 0
        for query, ranked in candidates.items()
        if ranked[0][0] == 0
    )


def test_any_tie_search_has_full_recall_when_prefixes_differ(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("ABCDEFGHIJKL", k=14)) for _ in range(120)]
    examples = [(name, "", None, seq, "a") for seq, name in enumerate(names)]
    queries = [
        ("".join(rng.choices("ABCXYZ", k=4)) + name[4:], "", None) for name in names
    ]
    actual = collect_neighbours(
        spark, queries, examples, 1, max_distance=5, any_tie=True, shape=MANY_BANDS
    )
    assert actual == brute_force_neighbours(queries, examples, 1, 5) and len(
        actual
    ) == len(names)


def test_returns_all_examples_when_fewer_than_k(spark):
    queries, examples = sample()
    two_examples = examples[:2]
    assert collect_neighbours(
        spark, queries, two_examples, 10
    ) == brute_force_neighbours(queries, two_examples, 10)
    assert collect_neighbours(spark, queries, [], 10) == {}
    assert collect_neighbours(spark, [], examples, 10) == {}
