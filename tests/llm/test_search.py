import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.llm import annuli, search
from hearthbook.llm.keyed_vectors import KeyedVectors
from hearthbook.llm.search import quantise, top_k
from tests.llm.corpus import rows_of

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>")
    return df.withColumns(
        {name: F.lit("mine") for name in ("pivot", "score", "query_id")}
    )


def brute_force(rows, queries, k):
    expected = Counter()
    for query_id, query in queries:
        candidates = [
            (-sum(map(int.__mul__, query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            expected[query_id, rank, vec_id, -negated_score] += 1
    return expected


@pytest.mark.parametrize("shard_rows", [7, 2048])
def test_top_k_matches_brute_force_on_clusters_duplicates_and_edge_cases(
    spark, as_on_a_cluster, shard_rows
):
    rng = np.random.default_rng(shard_rows)
    centres = rng.integers(-200, 200, (6, 5))
    vectors = (
        centres[rng.integers(0, 6, 900)] + rng.integers(-9, 9, (900, 5))
    ).tolist()
    vectors += [vectors[0]] * 600 + rng.integers(-2, 3, (200, 5)).tolist()
    edge_cases = [
        [],
        [0] * 5,
        [7],
        [1] * 9,
        [0] * 6 + [2 * 10**9 + 1],
        [0] * 6 + [2 * 10**9 - 1, 1],
    ]
    rows = list(enumerate(vectors + edge_cases))
    queries = [*rows[:1700:25], *rows[1700:], (-5, [3, -1, 4, 1, 5])]
    ignored_rows = [(5000, None), (5001, [1, None]), (None, [999] * 5), rows[0]]
    vectors_df = table(spark, rows + ignored_rows)
    queries_df = table(spark, queries + ignored_rows)
    result_df = top_k(vectors_df, queries_df, shard_rows=shard_rows)
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(rows, queries, 5)


def test_prunes_annuli_outside_search_radius(monkeypatch):
    angles = np.linspace(0, 3, 4096)
    points = (10**6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    centres = points[:1].astype(float)
    ids = np.arange(4096)
    distances = annuli.distances(points, centres)[:, 0]
    min_scores = np.full(4096, annuli.NO_MIN_SCORE)
    columns = (ids, np.zeros_like(ids), distances, points, min_scores)
    shard = KeyedVectors(*columns)
    query = KeyedVectors(*(column[1000:1001] for column in columns))
    original_products = annuli._products
    scan_sizes = []
    monkeypatch.setattr(
        annuli,
        "_products",
        lambda a, b: scan_sizes.append(len(b)) or original_products(a, b),
    )
    scores = np.where(ids == 1000, 0, points @ points[1000])
    result = annuli.search_shard(shard, query, centres, 3)
    assert result[1].tolist() == np.argsort(-scores)[:3].tolist()
    assert sum(scan_sizes) <= 512


@pytest.mark.parametrize(
    "low, high, width",
    [(-128, 127, 1), (0, 128, 2), (-(2**31), 5, 4), (-(2**63), 2**63 - 1, 8)],
)
def test_packing_is_lossless_and_uses_narrowest_dtype(low, high, width):
    ids = np.arange(100)
    vectors = np.tile([low, high], (100, 500))
    batch = KeyedVectors(
        ids, ids % 3, ids / 7, vectors, np.full(100, annuli.NO_MIN_SCORE)
    )
    packed = batch.pack()
    assert len(packed) // vectors.size == width
    np.testing.assert_equal(vars(KeyedVectors.unpack(packed)), vars(batch))


def test_batched_queries_prune_shards_of_clustered_vectors_without_losing_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    vectors = 1000 * np.eye(8, dtype=int)[np.arange(4000) % 8] + rng.integers(
        -9, 9, (4000, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    original_tiles = search._Index._tiles
    tile_counts = []

    def record_tile_counts(index, blocks_df):
        tiles_df = original_tiles(index, blocks_df)
        tile_counts.append((tiles_df.count(), index.shards.count() * blocks_df.count()))
        return tiles_df

    monkeypatch.setattr(search._Index, "_tiles", record_tile_counts)
    monkeypatch.setattr(search, "_BLOCK_QUERIES", 4)
    monkeypatch.setattr(search, "_LANE_BLOCKS", 5)
    result_df = top_k(table(spark, rows), table(spark, rows[::41]), shard_rows=100)
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(rows, rows[::41], 5)
    n_scanned, n_total = tile_counts[-1]
    assert n_scanned < n_total / 2


def test_quantised_vectors_with_fewer_candidates_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf]),
        (4, None),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding")))
    score = 128 * 256 - 256
    assert sorted(rows_of(top_k(vectors_df, vectors_df), *RESULT_COLUMNS)) == [
        (0, 1, 1, score),
        (1, 1, 0, score),
    ]


def test_accepts_any_norm_and_raises_only_when_returned_score_overflows(spark):
    rows = list(
        enumerate(
            [[256, 0], [256 * 2 * 10**7, 0], [1, 1], [-(2**62), 2**62], [0, 2**62]]
        )
    )
    vectors_df = table(spark, rows)
    queries_df = table(spark, rows[:2])
    assert rows_of(top_k(vectors_df, queries_df, k=3), *RESULT_COLUMNS) == brute_force(
        rows, rows[:2], 3
    )
    with pytest.raises(Exception, match="score of 3 for query . overflows"):
        top_k(vectors_df, queries_df, k=4).collect()


def test_handles_empty_vector_or_query_table(spark):
    vectors_df = table(spark, [(1, [1]), (2, [2])])
    empty_df = table(spark, [])
    assert (
        top_k(empty_df, vectors_df).collect()
        == top_k(vectors_df, empty_df).collect()
        == []
    )
