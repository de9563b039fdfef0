"""Bloom filter joins that avoid shuffling rows that cannot match, using only built-in functions.

A lookup table may be far too large to broadcast. A blocked Bloom filter of its keys (Putze, Sanders
and Singler, WEA 2007) has a configurable size and rules out most rows before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.session import materialise

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20

# A block is four 64-bit words, and a key sets two bits in each word of one block.
_WORDS = ("word_0", "word_1", "word_2", "word_3")


def split_by_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    bits_per_key: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the materialised ``lookup_df`` and the rest.

    Null keys never match. Exceeding the filter's capacity only adds false positives.
    """
    filter_bytes = min(lookup_df.count() * bits_per_key / 8, max_filter_bytes)
    n_blocks = max(math.floor(filter_bytes / (8 * len(_WORDS))), 1)
    join_key = F.col(key).cast(lookup_df.schema[key].dataType)
    block = F.pmod(F.xxhash64(join_key), F.lit(n_blocks))
    hash_cols = [
        F.when(join_key.isNotNull(), block).alias("block"),
        F.xxhash64(F.lit("bits"), join_key).alias("bits"),
    ]
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in _build_bit_masks())
    bloom_df = materialise(
        lookup_df.select(*hash_cols).groupBy("block").agg(*word_aggs)
    )
    hashed_df = df.select(F.struct("*").alias("row"), *hash_cols)
    probed_df = hashed_df.join(F.broadcast(bloom_df), "block", "left")
    all_bits_set = reduce(
        and_,
        (F.col(word).bitwiseAND(mask) == mask for word, mask in _build_bit_masks()),
    )
    is_candidate = F.coalesce(all_bits_set, F.lit(False))
    return probed_df.filter(is_candidate).select("row.*"), probed_df.filter(
        ~is_candidate
    ).select("row.*")


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a selective materialised lookup, prefiltering on the first join key."""
    candidates_df, unmatched_df = split_by_filter(df, lookup_df, on[0])
    # Avoid a broadcast: the table grows with the data, and compressed size understates memory use.
    joined_df = candidates_df.join(lookup_df.hint("merge"), list(on), how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if keeps_unmatched
        else joined_df
    )


def _build_bit_masks() -> list[tuple[str, Column]]:
    """Pair each word of a block with a key's bit mask. Six hash bits select each bit position."""

    def build_bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))"

    return [
        (word, F.expr(f"{build_bit_expr(2 * i)} | {build_bit_expr(2 * i + 1)}"))
        for i, word in enumerate(_WORDS)
    ]
