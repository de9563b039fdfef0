"""Exact top-k inner-product search with a pivot-distance index (Jagadish et al., TODS 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. The sorted keys are split
into shards whose size is bounded regardless of skew. Queries are keyed and split into blocks the
same way, so each block contains nearby queries. A first pass searches the key range around each
query. The k-th score from that pass sets a search radius, and the second pass scans only the
shards that the triangle inequality cannot prune for the query's block. Pruning uses only ids and
distances, before any vectors are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm import annuli
from hearthbook.llm.arrays import pack_lists, pack_structs
from hearthbook.llm.batches import with_batch_columns
from hearthbook.llm.frames import bounded_sample
from hearthbook.llm.keyed_vectors import KeyedVectors, as_matrix, rebatch_vectors
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import top_n_per_key
from hearthbook.session import (
    materialise,
    materialise_with_count,
    observe_metrics,
    get_parallelism,
    tidy,
)

_HITS_SCHEMA = "query_id LONG, vec_id LONG, score LONG"
_RESULT_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score LONG"
_ANNULI_TYPE = "ARRAY<STRUCT<pivot: LONG, near: DOUBLE, far: DOUBLE, square: DOUBLE>>"

_BLOCK_QUERIES = 1024

# Maximum components per shard or block; higher-dimensional vectors get fewer rows per batch.
_COMPONENTS_PER_BATCH = 1 << 20

# Query blocks per salt bucket (lane). Shards are replicated per bucket so no task gets all queries.
_LANE_BLOCKS = 256


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``; non-finite components become null."""
    return F.transform(
        embedding.cast("ARRAY<DOUBLE>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x)),
    )


@tidy
def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    max_pivots: int = 1024,
    sample_rows: int = 8192,
    shard_rows: int = 16384,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs require a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties are broken by ascending id. If there are fewer than ``k``
    candidates, all are returned. Pivots are fitted on at most ``sample_rows`` vectors. Every vector
    is indexed, and ``max_pivots``, ``sample_rows`` and ``shard_rows`` do not affect the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter or empty vectors are zero-padded. If either input is empty, the result
    is empty. Vectors may have any norm; an overflow error is raised only if a returned score does
    not fit in a 64-bit integer.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = _ValidVectors.of(vectors)
    valid_queries = _ValidVectors.of(queries)
    if not valid_vectors.count or not valid_queries.count:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index = _Index.of(valid_vectors, max_pivots, sample_rows, shard_rows)
    keyed_queries = materialise(_assign_pivots(valid_queries.rows, index.pivots))
    block_rows = valid_queries.fitting(_BLOCK_QUERIES)
    no_min_score = F.lit(annuli.NO_MIN_SCORE)
    initial_hits = index.search(
        keyed_queries.withColumn("floor", no_min_score), block_rows, k, home_only=True
    )
    min_scores = initial_hits.filter(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = keyed_queries.join(min_scores, "vec_id", "left")
    bounded_queries = materialise(
        bounded_queries.withColumn("floor", F.coalesce("floor", no_min_score))
    )
    hits = index.search(bounded_queries, block_rows, k)
    error_expr = "raise_error(concat('The score of ', vec_id, ' for query ', query_id, ' overflows'))"
    return hits.withColumn(
        "score", F.expr(f"if(abs(score) = {annuli.OVERFLOW}, {error_expr}, score)")
    )


@dataclass(frozen=True)
class _ValidVectors:
    """Valid vectors, deduplicated and materialised, with their row count and maximum dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> _ValidVectors:
        rows, metrics = observe_metrics(
            df.selectExpr(
                "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<LONG>) AS vector"
            )
            .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector")),
            count="count(*)",
            width="greatest(max(size(vector)), 1)",
        )
        return cls(materialise(rows), **metrics.get)

    def fitting(self, max_rows: int) -> int:
        """Return the batch size allowed by the component limit, clamped to ``[1, max_rows]``."""
        return max(min(max_rows, _COMPONENTS_PER_BATCH // self.width), 1)


@dataclass(frozen=True)
class _Index:
    """An index of packed shards, their annuli, and the maximum squared vector norm per pivot."""

    pivots: Broadcast
    largest_squares: np.ndarray
    shards: DataFrame

    @classmethod
    def of(
        cls, vectors: _ValidVectors, max_pivots: int, sample_rows: int, shard_rows: int
    ) -> _Index:
        """Build the index by choosing pivots and assigning each vector to the nearest one."""
        n_pivots = min(math.ceil(math.sqrt(vectors.count) / 4), max_pivots)
        sample = bounded_sample(vectors.rows, "vec_id", sample_rows).toArrow()["vector"]
        centres = annuli.choose_pivots(as_matrix(sample.combine_chunks()), n_pivots)
        pivots = vectors.rows.sparkSession.sparkContext.broadcast(centres)
        keyed_vectors = materialise(_assign_pivots(vectors.rows, pivots))
        shards = materialise(
            _pack_blocks(keyed_vectors, vectors.fitting(shard_rows), annuli.rings_of)
        )
        shard_annuli = shards.select(F.inline("rings"))
        max_squared_norms = np.zeros(len(centres))
        for pivot, squared_norm in (
            shard_annuli.groupBy("pivot").max("square").collect()
        ):
            max_squared_norms[pivot] = squared_norm
        return cls(pivots, max_squared_norms, shards)

    def search(
        self, queries: DataFrame, block_rows: int, k: int, home_only: bool = False
    ) -> DataFrame:
        """Return the top ``k`` hits per keyed query, among vectors scoring at least its ``floor``."""
        pivots = self.pivots
        max_squared_norms = self.largest_squares

        def get_search_annuli(block: KeyedVectors) -> dict[str, np.ndarray]:
            return annuli.compute_search_annuli(block, pivots.value, max_squared_norms)

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in zip(*batch.columns):
                    shard, block = (
                        KeyedVectors.unpack(packed.as_py()) for packed in tile
                    )
                    hits = annuli.search_shard(shard, block, pivots.value, k, home_only)
                    yield pa.record_batch(hits, ["query_id", "vec_id", "score"])

        blocks = _pack_blocks(
            queries, block_rows, annuli.rings_of if home_only else get_search_annuli
        )
        hits = self._tiles(blocks).mapInArrow(search_tiles, _HITS_SCHEMA)
        top_hits = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def _tiles(self, blocks: DataFrame) -> DataFrame:
        """Return the packed (shard, query block) pairs whose annuli overlap."""
        blocks, n_blocks = materialise_with_count(blocks)
        block_annuli = blocks.selectExpr("run AS block", "inline(rings)").drop("square")
        shard_annuli = self.shards.selectExpr("run", "inline(rings)").selectExpr(
            "run AS shard", "pivot", "near AS inside", "far AS outside"
        )
        salt_expr = (
            f"pmod(xxhash64(block), {math.ceil(n_blocks / _LANE_BLOCKS)}) AS lane"
        )
        overlapping = lookup_join(block_annuli, shard_annuli, "pivot").filter(
            "near <= outside AND far >= inside"
        )
        candidate_pairs = materialise(
            overlapping.selectExpr("shard", salt_expr, "block").distinct()
        )
        join_keys = ["shard", "lane"]
        n_partitions = get_parallelism(blocks.sparkSession)

        def attach_payload(
            ids: DataFrame, batches: DataFrame, id_col: str
        ) -> DataFrame:
            payloads = batches.selectExpr(
                f"run AS {id_col}", f"packed AS packed_{id_col}"
            )
            # Byte size does not reflect a tile's cost, so Spark must not coalesce these partitions.
            return lookup_join(ids, payloads, id_col).repartition(
                n_partitions, *join_keys
            )

        shards = attach_payload(
            candidate_pairs.select(join_keys).distinct(), self.shards, "shard"
        )
        tiles = attach_payload(candidate_pairs, blocks, "block").join(
            shards.hint("merge"), join_keys
        )
        return tiles.select("packed_shard", "packed_block")


def _assign_pivots(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    def find_nearest_pivots(batch: pa.Array) -> tuple:
        distances = annuli.distances(as_matrix(batch), pivots.value)
        return distances.argmin(axis=1), distances.min(axis=1)

    return with_batch_columns(
        vectors, ["vector"], find_nearest_pivots, "pivot LONG, distance DOUBLE"
    )


def _pack_blocks(
    keyed_vectors: DataFrame,
    size: int,
    get_annuli: Callable[[KeyedVectors], dict[str, np.ndarray]],
) -> DataFrame:
    """Pack sorted rows into blocks of up to ``size``, each with its first id as key and its annuli."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_vectors(batches, size):
            block_annuli = pack_structs(**get_annuli(block))
            columns = [
                block.ids[:1],
                pack_lists(np.array([len(block_annuli)]), block_annuli),
                [block.pack()],
            ]
            yield pa.record_batch(columns, ["run", "rings", "packed"])

    sort_keys = ["pivot", "distance", "vec_id"]
    sorted_vectors = keyed_vectors.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_vectors.mapInArrow(
        pack_partition, f"run LONG, rings {_ANNULI_TYPE}, packed BINARY"
    )
