"""Pivot selection, distance bounds and per-shard search for the pivot-distance index.

A vector at distance r from a pivot is at least ``|d - r|`` from a query at distance d from that
pivot. Since ``dot(q, x) = (|q|^2 + |x|^2 - |q - x|^2) / 2``, this caps their inner product.
"""

from __future__ import annotations

import numpy as np

from hearthbook.llm.arrays import concat_ranges, run_starts
from hearthbook.llm.keyed_vectors import KeyedVectors

# Scores and components that overflow 64 bits saturate at plus or minus this value.
OVERFLOW = 2**63 - 1

# The lowest possible score, used when a query has no minimum.
NO_MIN_SCORE = -OVERFLOW

# Bounds are widened by this fraction of the squared norms to cover floating-point rounding error.
_TOLERANCE = 1e-6

_ANNULUS_ROWS = 256


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(matrix, dtype=float).sum(axis=1)


def distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row to each pivot."""
    sq_norm_sums = squared_norms(matrix)[:, None] + squared_norms(pivots)
    return np.sqrt(
        np.maximum(sq_norm_sums - 2 * _products(matrix.astype(float), pivots), 0)
    )


def choose_pivots(sample: np.ndarray, count: int, n_iterations: int = 5) -> np.ndarray:
    """Compute up to ``count`` centroids of ``sample`` with a few k-means iterations."""
    pivots = sample[:count].astype(float)
    for _ in range(n_iterations if len(sample) else 0):
        assignments = distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def search_radius(
    query_sq_norms: np.ndarray,
    max_sq_norm: np.ndarray,
    pivot_distances: np.ndarray,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Return the maximum distance from each query at which a vector can reach its minimum score.

    ``max_sq_norm`` bounds the vectors' squared norms. A negative radius means none can qualify.
    """
    slack = _TOLERANCE * (query_sq_norms + max_sq_norm + pivot_distances**2) + 1
    sq_radius = query_sq_norms + max_sq_norm - 2.0 * min_scores + slack
    return np.where(
        min_scores == NO_MIN_SCORE,
        np.inf,
        np.sign(sq_radius) * np.sqrt(np.abs(sq_radius)),
    )


def rings_of(run: KeyedVectors) -> dict[str, np.ndarray]:
    """Return the distance range and maximum squared norm of a run's vectors, per ``pivot``."""
    starts = run_starts(run.pivots)
    return {
        "pivot": run.pivots[starts],
        "near": run.distances[starts] * (1 - _TOLERANCE),
        "far": np.maximum.reduceat(run.distances, starts) * (1 + _TOLERANCE),
        "square": np.maximum.reduceat(squared_norms(run.vectors), starts),
    }


def compute_search_annuli(
    queries: KeyedVectors, centroids: np.ndarray, max_sq_norms: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the distance range per ``pivot`` where a vector could meet a query's minimum score."""
    pivot_distances = distances(queries.vectors, centroids)
    query_sq_norms = squared_norms(queries.vectors)[:, None]
    min_scores = queries.floors[:, None]
    radius = search_radius(query_sq_norms, max_sq_norms, pivot_distances, min_scores)
    is_candidate = radius >= 0
    candidate_pivots = np.flatnonzero(is_candidate.any(axis=0))
    return {
        "pivot": candidate_pivots,
        "near": (pivot_distances - radius).min(
            axis=0, where=is_candidate, initial=np.inf
        )[candidate_pivots],
        "far": (pivot_distances + radius).max(axis=0, where=is_candidate, initial=0)[
            candidate_pivots
        ],
        "square": max_sq_norms[candidate_pivots],
    }


def search_shard(
    shard: KeyedVectors,
    queries: KeyedVectors,
    centroids: np.ndarray,
    k: int,
    home_only: bool = False,
) -> list[np.ndarray]:
    """Return query ids, vector ids and scores of the top ``k`` hits meeting each query's minimum.

    The shard is scanned by annulus, nearest to the queries first. Each query prunes annuli outside
    its search radius, which shrinks as better matches are found. With ``home_only``, a query
    searches only the annuli of its own pivot.
    """
    query_sq_norms = squared_norms(queries.vectors)
    min_scores = queries.floors.copy()
    starts = run_starts(shard.pivots, np.arange(len(shard.ids)) // _ANNULUS_ROWS)
    stops = np.append(starts[1:], len(shard.ids))
    pivots = shard.pivots[starts]
    max_sq_norms = np.maximum.reduceat(squared_norms(shard.vectors), starts)
    pivot_distances = distances(queries.vectors, centroids[pivots])
    lower_bounds = np.abs(
        pivot_distances
        - np.clip(pivot_distances, shard.distances[starts], shard.distances[stops - 1])
    )

    top_hits = np.zeros((3, 0), np.int64)
    for i in np.argsort(np.median(pivot_distances + lower_bounds, axis=0)):
        in_radius = lower_bounds[:, i] <= search_radius(
            query_sq_norms, max_sq_norms[i], pivot_distances[:, i], min_scores
        )
        active = np.flatnonzero(
            in_radius & (queries.pivots == pivots[i]) if home_only else in_radius
        )
        if not len(active):
            continue
        annulus = slice(starts[i], stops[i])
        max_sq_product = query_sq_norms[active].max() * max_sq_norms[i]
        scores = _compute_inner_products(
            queries.vectors[active], shard.vectors[annulus], max_sq_product
        )
        scores[queries.ids[active, None] == shard.ids[annulus]] = NO_MIN_SCORE - 1
        exceeds_k = np.count_nonzero(scores >= min_scores[active, None], axis=1) > k
        if exceeds_k.any():
            min_scores[active[exceeds_k]] = np.partition(scores[exceeds_k], -k)[:, -k]
        query_idx, vector_idx = np.nonzero(scores >= min_scores[active, None])
        new_hits = [
            active[query_idx],
            shard.ids[annulus][vector_idx],
            scores[query_idx, vector_idx],
        ]
        top_hits, rank = _rank_hits(np.hstack([top_hits, new_hits]))
        min_scores[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
        top_hits = top_hits[:, rank < k]
    return [queries.ids[top_hits[0]], top_hits[1], top_hits[2]]


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector id, score) hits by descending score per query, and 0-based ranks."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits, concat_ranges(0, np.diff(run_starts(hits[0]), append=hits.shape[1]))


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, max_sq_product: float
) -> np.ndarray:
    """Compute exact inner products, given that their squares are at most ``max_sq_product``."""
    # Doubles are fast, and exact as long as no sum of products can exceed 2**53.
    if max_sq_product < 2.0**104:
        return _products(left.astype(float), right.astype(float)).astype(np.int64)
    if max_sq_product < 2.0**125:
        return _products(left, right)
    bigint_matrices = (matrix.astype(object) for matrix in (left, right))
    scaled_matrices = (
        np.where(abs(matrix) >= OVERFLOW, matrix * 2**128, matrix)
        for matrix in bigint_matrices
    )
    return np.clip(_products(*scaled_matrices), -OVERFLOW, OVERFLOW).astype(np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T
