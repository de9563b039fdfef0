"""Batches of vectors sorted by index key, serializable as a single binary value."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthbook.llm.arrays import list_lengths, owners, concat_ranges


@dataclass(frozen=True)
class KeyedVectors:
    """An index shard or query block, sorted by nearest pivot and distance to that pivot.

    ``floors`` is only set for queries: the minimum score a vector needs to enter their top k.
    """

    ids: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> KeyedVectors:
        """Build from ``vec_id``, ``pivot``, ``distance``, ``vector`` and an optional ``floor``."""
        keys = (table[name].to_numpy() for name in ("vec_id", "pivot", "distance"))
        min_scores = (
            table["floor"].to_numpy()
            if "floor" in table.column_names
            else np.zeros(0, np.int64)
        )
        return cls(*keys, as_matrix(table["vector"].combine_chunks()), min_scores)

    @classmethod
    def unpack(cls, payload: bytes) -> KeyedVectors:
        """Deserialize the output of :meth:`pack`, upcasting integers back to int64."""
        with np.load(io.BytesIO(payload)) as arrays:
            return cls(**{name: _upcast(values) for name, values in arrays.items()})

    def pack(self) -> bytes:
        """Serialize all arrays, downcasting integers to the smallest dtype that fits."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{name: _downcast(values) for name, values in vars(self).items()}
        )
        return buffer.getvalue()


def rebatch_vectors(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[KeyedVectors]:
    """Regroup sorted rows into batches of ``batch_size``; only the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cutoff = len(table) - len(table) % batch_size
        for start in range(0, cutoff, batch_size):
            yield KeyedVectors.of(table.slice(start, batch_size))
        pending = table.slice(cutoff).to_batches() if cutoff < len(table) else []
    if pending:
        yield KeyedVectors.of(pa.Table.from_batches(pending))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, right-padding shorter vectors with zeros."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[owners(lengths), concat_ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i":
        return values
    signed_bound = min(values.min(initial=0), ~values.max(initial=0))
    return values.astype(np.min_scalar_type(signed_bound))


def _upcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64) if values.dtype.kind == "i" else values
