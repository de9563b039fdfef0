import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.operators.edit_distance import PackedStrings, distances
from hearthbook.operators.neighbours import build_index_entries
from hearthbook.operators.tiles import Block
from tests.brute_force import generate_descriptions, edit_distance

ALPHABET = "AB Łé🍜\n\0"
TEXT = st.text(ALPHABET, max_size=8) | st.text(ALPHABET, min_size=60, max_size=140)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)
thorough_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def compute_expected_distances(left, right):
    return np.array([[edit_distance(a, b) for b in right] for a in left])


@thorough_settings
@given(TEXTS, TEXTS)
def test_distances_match_brute_force(left, right):
    left_indices, right_indices = np.divmod(
        np.arange(len(left) * len(right)), len(right)
    )
    actual = distances(
        PackedStrings(left), PackedStrings(right), left_indices, right_indices
    )
    assert actual.tolist() == compute_expected_distances(left, right).ravel().tolist()


@pytest.mark.parametrize("longest", [253, 300])
def test_count_filter_is_a_tight_lower_bound_on_edit_distance(spark, longest):
    texts = [
        *generate_descriptions(random.Random(longest), 60),
        "A" * longest,
        "B" * longest,
        " ",
        "  A",
    ]
    examples_df = spark.createDataFrame(
        list(enumerate(texts)), "seq BIGINT, text STRING"
    )
    entries = build_index_entries(
        examples_df.selectExpr("*", "'' AS label"), 1
    ).toArrow()
    indexed_texts = entries["text"].to_pylist()
    lower_bounds = Block(entries).bounds(entries)
    exact_distances = compute_expected_distances(indexed_texts, indexed_texts)
    assert (
        lower_bounds <= exact_distances
    ).all() and lower_bounds.sum() > 0.9 * exact_distances.sum()
