"""Rank, deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join

# New rows are numbered in this many independent hash buckets to avoid a single-task bottleneck.
_SEQ_BUCKETS = 65536


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the window group limit both before and after the shuffle (for ``n`` up to 1000),
    so even the hottest key shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_txn_id(df: DataFrame) -> DataFrame:
    """Keep the earliest stored row for each ``txn_id``."""
    return first_per_key(df, ["txn_id"], ["seq"])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``incoming``.

    If the batch is small enough, Spark broadcasts its keys and does not shuffle the stored rows.
    """
    cast_keys = [F.col(key).cast(stored.schema[key].dataType) for key in keys]
    return lookup_join(stored, incoming.select(cast_keys), keys, "left_semi")


def unseen(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``incoming`` (one per key) whose key is not in ``stored``.

    Spark would push an anti-join below the upstream deduplication, sending all duplicates of a hot
    key to one task. An outer join is not pushed down.
    """
    stored_keys = stored.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (
        incoming.join(stored_keys, list(keys), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Replace matching stored rows in full and insert new ones. Both inputs need unique keys.

    A stored row is kept if its ``version`` column is higher than the incoming row's. A replaced row
    retains its ``seq``, so the upsert is idempotent.
    """
    value_cols = [column for column in stored.columns if column not in keys]
    updates = incoming.select(*keys, F.struct(*value_cols).alias("_new"))
    keep_stored = (
        f"_new IS NULL OR {version} > _new.{version}" if version else "_new IS NULL"
    )
    merge_exprs = [
        (
            "coalesce(seq, _new.seq) AS seq"
            if column == "seq"
            else f"if({keep_stored}, {column}, _new.{column}) AS {column}"
        )
        for column in value_cols
    ]
    return stored.join(updates, list(keys), "full").selectExpr(*keys, *merge_exprs)


def last_seq(stored: DataFrame) -> Column:
    """Return the table's highest ``seq``, or 0 if there is none, as a scalar subquery."""
    return stored.selectExpr("coalesce(max(seq), 0)").scalar()


def assign_sequence_numbers(
    df: DataFrame, max_seq: Column, keys: Sequence[str]
) -> DataFrame:
    """Assign a unique, deterministic ``seq`` above ``max_seq`` to rows with distinct keys."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SEQ_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("BIGINT")
    )
    numbered = df.withColumn("seq", row_number * _SEQ_BUCKETS + bucket)
    return numbered.withColumn("seq", F.col("seq") + max_seq)
