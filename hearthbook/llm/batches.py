"""Apply NumPy functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.llm.frames import with_struct_fields
from hearthbook.session import distribute_package

# Approximate chunk size, measured on the first input column. A single large row may exceed it.
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 12

# A task merges its partial counts above this many buffered rows, and flushes if over half remain.
_MAX_PENDING_ROWS = 1 << 20

# Takes one Arrow array per input column and returns one array or list per output column.
BatchFunction = Callable[..., Sequence[Any]]


def with_batch_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    batch_fn: BatchFunction,
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using ``batch_fn``, which must return one value per row.

    Only ``input_cols`` are sent to Python. Existing columns with the same names are replaced.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in _map_batches(
            (batch.flatten() for batch in batches), batch_fn, arrow_schema
        ):
            yield result.to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and rerun it.
    batch_udf = F.arrow_udf(compute, schema).asNondeterministic()
    return with_struct_fields(df, batch_udf(F.struct(*input_cols)))


def flat_map(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Apply ``batch_fn`` to the columns of ``df``, producing any number of output rows."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _map_batches(
            (batch.columns for batch in batches), batch_fn, arrow_schema
        ),
        schema,
    )


def count_keys(df: DataFrame, batch_fn: BatchFunction, key_schema: str) -> DataFrame:
    """Sum ``count`` per key, where ``batch_fn`` returns the ``key_schema`` columns, then counts.

    Each task pre-aggregates its counts, so a key is shuffled about once per task.
    """
    distribute_package(df.sparkSession)
    schema = f"{key_schema}, count LONG"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    key_cols = arrow_schema.names[:-1]

    def merge_counts(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(pending, arrow_schema).group_by(
            key_cols, use_threads=False
        )
        totals = groups.aggregate([("count", "sum")]).select([*key_cols, "count_sum"])
        return totals.rename_columns(arrow_schema.names).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for result in _map_batches(
            (batch.columns for batch in batches), batch_fn, arrow_schema
        ):
            pending.append(result)
            if sum(map(len, pending)) > _MAX_PENDING_ROWS:
                pending = merge_counts(pending)
                if sum(map(len, pending)) > _MAX_PENDING_ROWS // 2:
                    yield from pending
                    pending = []
        yield from merge_counts(pending)

    return (
        df.mapInArrow(count_partition, schema)
        .groupBy(key_cols)
        .agg(F.sum("count").alias("count"))
    )


def _map_batches(
    batches: Iterable[Sequence[pa.Array]], batch_fn: BatchFunction, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        for start, stop in _get_chunk_bounds(columns[0]):
            values = batch_fn(*(column[start:stop] for column in columns))
            yield pa.record_batch(
                list(map(_as_arrow, values, schema.types)), schema=schema
            )
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS, since a worker outlives its task and may stay idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _get_chunk_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    is_list = pa.types.is_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    sizes = np.maximum(lengths.fill_null(0).to_numpy(), CHUNK_BYTES // CHUNK_ROWS)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
    )


def _as_arrow(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(kind, safe=False)
    return pa.array(values, kind)
