"""Per-task nearest-neighbour search of one index block for one partition of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.operators import edit_distance
from hearthbook.operators.edit_distance import PackedStrings

NO_LIMIT = 2**31 - 2

# The q-gram columns with their gram size q, and the number of hash buckets for q-grams.
GRAM_COLUMNS = {"unigrams": 1, "bigrams": 2}
GRAM_CLASSES = 2048

_QUERY_BATCH_SIZE = 128


def find_nearest_in_block(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query with its ``k`` nearest ``neighbours`` within its search radius.

    Ties are broken by lowest seq. For queries with many candidates, those with the smallest lower
    bounds are evaluated first to tighten the radius.
    """
    block = Block(entries)
    results = []
    for batch in _batch_by_length(queries):
        texts = PackedStrings(batch["text"].to_pylist())
        origins = batch["origin"]
        bounds = block.bounds(batch)
        radius = np.minimum(batch["radius"].to_numpy(), np.iinfo(bounds.dtype).max)
        candidates = bounds <= radius.astype(bounds.dtype)[:, None]
        for query in np.flatnonzero(
            [np.count_nonzero(row) > 20 * k for row in candidates]
        ):
            cumulative_counts = np.cumsum(np.bincount(bounds[query, candidates[query]]))
            candidates[query] = bounds[query] <= int(
                np.searchsorted(cumulative_counts, 3 * k)
            )
        hits = block.measure(texts, origins, candidates, radius)
        query, distance = hits[:2, _places(hits[0]) == k - 1]
        radius[query] = distance
        remaining = (bounds <= radius.astype(bounds.dtype)[:, None]) & ~candidates
        hits = _sort_by_distance(
            np.hstack([hits, block.measure(texts, origins, remaining, radius)])
        )
        neighbours = block.listed(hits[:, _places(hits[0]) < k], len(batch))
        query_keys = batch.select(["scope", "text", "origin"])
        results.append(query_keys.append_column("neighbours", neighbours))
    return pa.concat_tables(results)


class Block:
    """A block of index entries with a dense postings matrix (q-gram hash bucket by entry)."""

    def __init__(self, entries: pa.Table):
        self._entries = entries
        self._texts = PackedStrings(entries["text"].to_pylist())
        copies = entries["copies"].combine_chunks()
        self._seqs, self._labels = copies.flatten().flatten()
        self._copies = copies.value_lengths().to_numpy()
        entry_indices = np.repeat(np.arange(len(entries)), self._texts.lengths + 1)
        self._postings = {}
        for column in GRAM_COLUMNS:
            self._postings[column] = np.zeros((GRAM_CLASSES, len(entries)), np.uint8)
            self._postings[column][
                pc.list_flatten(entries[column]).to_numpy(), entry_indices
            ] = 1

    def bounds(self, queries: pa.Table) -> np.ndarray:
        """Compute the q-gram lower bound on edit distance for every query-entry pair."""
        query_sizes = pc.utf8_length(queries["text"]).to_numpy() + 1
        entry_sizes = self._texts.lengths + 1
        dtype = (
            np.uint8
            if max(query_sizes.max(initial=0), entry_sizes.max(initial=0)) < 255
            else np.int32
        )
        max_sizes = np.maximum(
            query_sizes.astype(dtype)[:, None], entry_sizes.astype(dtype)
        )
        bounds = np.zeros_like(max_sizes)
        overlap = np.empty_like(max_sizes)
        for column, q in GRAM_COLUMNS.items():
            grams = np.split(
                pc.list_flatten(queries[column]).to_numpy(), np.cumsum(query_sizes)
            )
            for row, query_grams in zip(overlap, grams):
                self._postings[column].take(query_grams, axis=0).sum(
                    axis=0, dtype=dtype, out=row
                )
            np.maximum(bounds, (max_sizes - overlap + q - 1) // q, out=bounds)
        return bounds

    def measure(
        self,
        texts: PackedStrings,
        origins: pa.ChunkedArray,
        pair_mask: np.ndarray,
        radius: np.ndarray,
    ) -> np.ndarray:
        """Compute edit distances for the pairs in ``pair_mask`` and return hits within ``radius``.

        Pairs with the same origin are skipped. The result has one column per hit, and its rows are
        query, distance, seq, entry and example.
        """
        query, entry = np.divmod(np.flatnonzero(pair_mask), max(self._texts.count, 1))
        if origins.null_count < len(origins):
            same_origin = pc.equal(
                origins.take(query), self._entries["origin"].take(entry)
            )
            is_eligible = ~same_origin.fill_null(False).to_numpy()
            query = query[is_eligible]
            entry = entry[is_eligible]
        if not len(query):
            return np.zeros((5, 0), np.int64)
        distance = edit_distance.distances(texts, self._texts, query, entry)
        within_radius = np.flatnonzero(distance <= radius[query])
        pair = np.repeat(within_radius, self._copies[entry[within_radius]])
        example = (np.cumsum(self._copies) - self._copies)[entry[pair]] + _places(pair)
        seq = self._seqs.to_numpy()[example]
        return _sort_by_distance(
            np.vstack([query[pair], distance[pair], seq, entry[pair], example])
        )

    def listed(self, hits: np.ndarray, n_queries: int) -> pa.ListArray:
        """Group hits by query into lists of ``(distance, seq, text, label)`` structs."""
        query, distance, seq, entry, example = hits
        fields = {
            "distance": distance.astype(np.int32),
            "seq": seq,
            "text": self._entries["text"].take(entry).combine_chunks(),
            "label": self._labels.take(example),
        }
        neighbours = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(query, range(n_queries + 1)), neighbours
        )


def _sort_by_distance(hits: np.ndarray) -> np.ndarray:
    return hits[:, np.lexsort(hits[2::-1])]


def _places(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def _batch_by_length(queries: pa.Table) -> Iterator[pa.Table]:
    """Batch queries by text length, since the longest text determines the cost of a batch."""
    if not len(queries):
        yield queries
    extra_words = (
        pc.utf8_length(queries["text"]).to_numpy() - 1
    ) // edit_distance.WORD_BITS
    _, length_buckets = np.frexp(extra_words)
    for bucket in np.unique(length_buckets):
        bucket_queries = queries.filter(length_buckets == bucket)
        for offset in range(0, len(bucket_queries), _QUERY_BATCH_SIZE):
            yield bucket_queries.slice(offset, _QUERY_BATCH_SIZE)
