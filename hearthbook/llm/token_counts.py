"""Count tokens without generating token ids, tokenizing each distinct pre-token only once.

A document's count is the sum of frequency times subword count over its distinct pre-tokens. The
join between the two is split by frequency. The most frequent pre-tokens, which would be hot keys
and account for most rows, are broadcast and joined map-side; the rest go through a shuffle join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm import arrays
from hearthbook.llm.batches import count_keys, with_batch_columns
from hearthbook.llm.frames import select_most_frequent
from hearthbook.llm.pretokens import ByteLevelTokenizer
from hearthbook.session import materialise, tidy

# Longer pre-tokens are never broadcast, which also bounds the broadcast size in bytes.
_MAX_BROADCAST_LENGTH = 32


@tidy
def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level tokenizer.

    ``max_broadcast_rows`` limits how many pre-tokens are joined without a shuffle and does not
    affect the counts. Null texts are treated as empty, and texts may have any length. Every input
    row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(ByteLevelTokenizer(tokenizer_path))
    pre_token_counts = count_keys(
        docs.select("text"), partial(_count_pre_tokens, tokenizer), "pre_token STRING"
    )
    vocabulary = materialise(
        with_batch_columns(
            materialise(pre_token_counts),
            ["pre_token"],
            partial(_count_subword_tokens, tokenizer),
            "n LONG",
        )
    )
    broadcastable = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_LENGTH
    )
    common = (
        select_most_frequent(broadcastable, "count", max_broadcast_rows)
        .select("pre_token", "n")
        .toArrow()
    )
    partial_counts = with_batch_columns(
        docs.select("doc_id", "text"),
        ["text"],
        partial(_count_common_tokens, tokenizer, sc.broadcast(common.combine_chunks())),
        "n_bytes LONG, common LONG, others ARRAY<STRUCT<pre_token: STRING, frequency: LONG>>",
    )
    partial_counts = materialise(
        partial_counts.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    # Both sides are materialised and the sum groups by another key, so Spark can split skewed keys.
    rare_counts = (
        partial_counts.selectExpr("row", "inline(others)")
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.expr("sum(frequency * n) AS rare"))
    )
    return materialise(
        partial_counts.join(rare_counts, "row", "left").selectExpr(
            "doc_id", "n_bytes", "common + coalesce(rare, 0) AS n_tokens"
        )
    )


def _extract_pre_tokens(
    tokenizer: ByteLevelTokenizer, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's dictionary code, and the count per text."""
    segments = tokenizer.segments(texts)
    pre_token_lists = pc.split_pattern(tokenizer.pre_tokens(segments.distinct), " ")
    encoded = pre_token_lists.flatten().dictionary_encode()
    codes_by_segment = pa.ListArray.from_arrays(
        pre_token_lists.offsets, encoded.indices
    ).take(segments.codes)
    counts_per_text = np.diff(codes_by_segment.offsets.to_numpy()[segments.offsets])
    return encoded.dictionary, codes_by_segment.flatten().to_numpy(), counts_per_text


def _count_pre_tokens(tokenizer: Broadcast, texts: pa.Array) -> tuple:
    dictionary, codes, _ = _extract_pre_tokens(tokenizer.value, texts)
    return dictionary, np.bincount(codes)


def _count_subword_tokens(tokenizer: Broadcast, pre_tokens: pa.Array) -> list:
    return [list(map(tokenizer.value.count_pieces, pre_tokens.to_pylist()))]


def _count_common_tokens(
    tokenizer: Broadcast, common: Broadcast, texts: pa.Array
) -> tuple:
    """Return each text's byte length, token count of common pre-tokens, and other frequencies."""
    dictionary, codes, counts_per_text = _extract_pre_tokens(tokenizer.value, texts)
    pairs, frequencies = np.unique(
        arrays.owners(counts_per_text) << 32 | codes, return_counts=True
    )
    text_idx, code = pairs >> 32, pairs & 0xFFFFFFFF
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    lookup_idx = pc.index_in(dictionary, value_set=common.value["pre_token"])
    n_subwords = common.value["n"].take(lookup_idx).fill_null(0).to_numpy()[code]
    is_rare = n_subwords == 0
    rare_pre_tokens = arrays.pack_structs(
        pre_token=dictionary.take(code[is_rare]), frequency=frequencies[is_rare]
    )
    return (
        pc.binary_length(texts).fill_null(0),
        arrays.row_sums(frequencies * n_subwords, offsets),
        arrays.pack_lists(arrays.row_sums(is_rare, offsets), rare_pre_tokens),
    )
