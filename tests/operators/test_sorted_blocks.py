"""Tests for sorted-block neighbour search. All descriptions and typos are synthetic."""

import random
import string

from hearthbook.operators.neighbours import GramIndex
from hearthbook.operators.sorted_blocks import (
    BlockingConfig,
    assign_blocks,
    find_approximate_neighbours,
)
from tests.brute_force import generate_descriptions, edit_distance, apply_random_edits


def build_index(spark, texts, k):
    examples = [(text, seq, "a") for seq, text in enumerate(texts)]
    return GramIndex.of(
        spark.createDataFrame(examples, "text STRING, seq LONG, label STRING"), k
    )


def create_queries_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text STRING")


def collect_distances_and_seqs(df):
    return {
        text: [neighbour[:2] for neighbour in neighbours]
        for text, neighbours in df.collect()
    }


def test_single_block_matches_brute_force(spark):
    rng = random.Random(1)
    indexed_texts = generate_descriptions(rng, 80)
    query_texts = generate_descriptions(rng, 40)
    result_df = find_approximate_neighbours(
        create_queries_df(spark, [*query_texts, None]),
        build_index(spark, [*indexed_texts, None], 3),
    )
    assert collect_distances_and_seqs(result_df) == {
        query: sorted(
            (edit_distance(query, text), seq) for seq, text in enumerate(indexed_texts)
        )[:3]
        for query in query_texts
    }


def test_small_blocks_have_high_recall_when_prefix_and_suffix_differ(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    alphabet = string.ascii_uppercase
    indexed_texts = ["".join(rng.choices(alphabet, k=24)) for _ in range(1500)]
    seq_by_query = {
        rng.choice(alphabet)
        + apply_random_edits(rng, text, 1, alphabet)
        + rng.choice(alphabet): seq
        for seq, text in enumerate(indexed_texts)
    }
    index = build_index(spark, indexed_texts, 1)
    result_df = find_approximate_neighbours(
        create_queries_df(spark, seq_by_query), index, 5, BlockingConfig(block_size=32)
    )
    neighbours_by_query = collect_distances_and_seqs(result_df)
    assert len(neighbours_by_query) >= 0.95 * len(seq_by_query)
    for query, neighbours in neighbours_by_query.items():
        assert neighbours == [
            (
                edit_distance(query, indexed_texts[seq_by_query[query]]),
                seq_by_query[query],
            )
        ]


def test_block_size_is_bounded_for_near_duplicate_texts(spark, configure):
    entries_df = build_index(
        spark, [f"FUEL STOP #{n:04}" for n in range(1000)], 1
    ).entries
    queries_df = create_queries_df(spark, ["", "FUEL STOP #", "FUEL STOP #0500", "🍜"])

    def collect_block_assignments(num_partitions):
        configure({"spark.sql.adaptive.enabled": "false"})
        configure({"spark.sql.shuffle.partitions": num_partitions})
        assignments_df = assign_blocks(
            queries_df, entries_df, BlockingConfig(orders=4, block_size=50)
        )
        return sorted(
            assignments_df.selectExpr("scope", "text", "copies IS NOT NULL").collect()
        )

    rows = collect_block_assignments("7")
    scopes = [scope for scope, _, is_entry in rows if is_entry]
    assert len(rows) == 4 * 1004 and {scopes.count(row.scope) for row in rows} == {50}
    assert collect_block_assignments("2") == rows
