"""Approximate nearest neighbours at a fixed cost per query, by multi-pass sorted neighbourhood.

Texts a few edits apart share most of their substrings, so some sort order places them close
together (Hernández and Stolfo, SIGMOD 1995). Index entries and queries are sorted in several
orders, each split into blocks with equal entry counts. For each order, a query runs an exact search
in the one block it falls into. A larger index adds blocks without adding work per query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.keyed import union_all
from hearthbook.operators.neighbours import ENTRY_TYPES, GramIndex, build_probes
from hearthbook.operators.ordered import running_total
from hearthbook.session import materialise, repartition_small_scan

_ANCHOR_LENGTH = 3

_IS_ENTRY = "copies IS NOT NULL"


@dataclass(frozen=True)
class BlockingConfig:
    """The number of sort orders and of entries per block. Increasing either improves recall."""

    orders: int = 6
    block_size: int = 1024

    def __post_init__(self) -> None:
        if self.orders < 1 or self.block_size < 1:
            raise ValueError(
                "A search needs at least one order, and a block at least one entry"
            )


def find_approximate_neighbours(
    queries: DataFrame,
    index: GramIndex,
    max_distance: int | None = None,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each distinct query ``text`` with the k nearest ``neighbours`` in its blocks, if any.

    Distances are exact, and so is the whole result if the index fits in one block. The result does
    not depend on partitioning. Scopes, origins and null texts are ignored.
    """
    blocked = materialise(assign_blocks(queries, index.entries, blocking, max_distance))
    block_index = GramIndex(blocked.filter(_IS_ENTRY).drop("radius"), index.k)
    matches = block_index.nearest_by_block(
        blocked.filter(f"NOT {_IS_ENTRY}").drop("copies")
    )
    merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours"))))
    return matches.groupBy("text").agg(F.slice(merged, 1, index.k).alias("neighbours"))


def assign_blocks(
    queries: DataFrame,
    entries: DataFrame,
    blocking: BlockingConfig,
    max_distance: int | None = None,
) -> DataFrame:
    """Return each entry and distinct query once per sort order, with its block ID as ``scope``.

    A query has null ``copies`` and takes the block of the last entry sorting at or before it.
    """
    sort_keys = F.array(*map(_sort_key, range(blocking.orders)))
    combined = union_all(
        [
            repartition_small_scan(entries),
            build_probes(queries.select("text"), max_distance),
        ]
    )
    # The sort samples its input first, so materialise the keys to avoid computing them twice.
    with_keys = materialise(combined.withColumn("keys", sort_keys))
    exploded = with_keys.select(
        *combined.columns, F.posexplode("keys").alias("order_no", "key")
    )
    order_by = ["key", "text", F.array_min("copies.seq").asc_nulls_last()]
    with_counts = running_total(
        exploded, ["order_no"], order_by, f"int({_IS_ENTRY})", "entries"
    )
    block_id = (
        f"concat(order_no, '/', greatest(entries - 1, 0) DIV {blocking.block_size})"
    )
    return with_counts.withColumn("scope", F.expr(block_id)).select(
        *ENTRY_TYPES, "radius"
    )


def _sort_key(order_no: int) -> Column:
    """Build a sort key: the text, reversed for odd orders and rotated to an anchor from order 2 on.

    The anchor is the q-gram with the lowest hash for this order. Edits elsewhere rarely change it,
    so texts that differ at both ends can still sort close together.
    """
    text = F.reverse("text") if order_no % 2 else F.col("text")
    if order_no < 2:
        return text
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("text") - _ANCHOR_LENGTH + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda pos: F.hash(F.lit(order_no), F.substring("text", pos, _ANCHOR_LENGTH)),
    )
    offset = F.array_position(hashes, F.array_min(hashes)).cast("int") - 1
    if order_no % 2:
        offset = F.greatest(F.length("text") - offset - _ANCHOR_LENGTH, F.lit(0))
    return F.substring(F.repeat(text, 2), offset + 1, F.length("text"))
