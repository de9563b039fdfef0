"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it maps
the n-th piece of each length to a sequence. Spark then numbers the pieces and joins them to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm import arrays
from hearthbook.llm.batches import flat_map
from hearthbook.llm.configurations import Configuration, plan_packing
from hearthbook.llm.frames import get_unique_column_name
from hearthbook.llm.pretokens import TOKEN_ID, ByteLevelTokenizer
from hearthbook.operators.ordered import number_rows
from hearthbook.session import materialise, tidy

_SLOT_COLUMNS = [
    "length",
    "after",
    "through",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` and ``length`` in tokens,
    and ``token_ids`` as little-endian uint32 values. Only a document's first piece can be shorter
    than ``capacity``. Null or empty text yields one piece containing only ``end_id``. Texts may be
    of any length. Rows are processed independently, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        ByteLevelTokenizer(tokenizer_path)
    )
    return flat_map(
        docs.select("text", "doc_id"),
        partial(_tokenize_and_split, tokenizer, capacity, end_id),
        "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY",
    )


@tidy
def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's ``sequence_id`` and ``offset``.

    Both are zero-based with no gaps. ``pieces`` requires ``doc_id``, ``piece`` and a ``length``
    from 1 to ``capacity``; pieces of equal length are assigned in ``doc_id``, ``piece`` order.
    Duplicate rows each get their own slot, and empty input produces empty output. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = get_unique_column_name(pieces, "row")
    indexed_pieces = materialise(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    # Map all out-of-range lengths to 0, which the planner rejects.
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    plan = plan_packing(
        dict(indexed_pieces.groupBy(length_bucket).count().collect()), capacity
    )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan))
    order_cols = ["doc_id", "piece", row_id_col]
    assignments = (
        number_rows(
            indexed_pieces.select("length", *order_cols),
            ["length"],
            order_cols,
            "number",
        )
        .join(F.broadcast(slots), "length")
        .filter("number > after AND number <= through")
        .selectExpr(
            row_id_col,
            "first_sequence + (number - after - 1) DIV per_sequence AS sequence_id",
            "first_offset + (number - after - 1) % per_sequence * length AS offset",
        )
    )
    return indexed_pieces.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces.

    ``packed`` is the output of :func:`pack_pieces`, so each group is at most one sequence long and
    has unique offsets. Null ``doc_id`` values are preserved, and duplicate documents each keep
    their pieces. Other columns are ignored, and empty input produces empty output.
    """
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "token_ids"))
            ).alias("parts")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, texts: pa.Array, doc_ids: pa.Array
) -> tuple:
    data, offsets = arrays.unpack_bytes(tokenizer.value.encode(texts))
    offsets = offsets // TOKEN_ID.itemsize
    flat_ids = np.insert(data.view(TOKEN_ID), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    text_indices = arrays.owners(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    stops = token_counts[text_indices] - capacity * (
        piece_counts[text_indices] - 1 - piece_indices
    )
    starts = np.maximum(stops - capacity, 0)
    token_ids = arrays.pack_bytes(
        flat_ids, arrays.lengths_to_offsets(stops - starts) * TOKEN_ID.itemsize
    )
    return doc_ids.take(text_indices), piece_indices, starts, stops - starts, token_ids


def _build_slot_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build a lookup table mapping ranges of equal-length pieces to sequences and offsets.

    There is one row per configuration and distinct length in it, regardless of the piece count.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(lengths).items():
            previous_count = assigned_counts[length]
            assigned_counts[length] += count * n_sequences
            rows.append(
                (
                    length,
                    previous_count,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += count * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
