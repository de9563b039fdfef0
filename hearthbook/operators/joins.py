"""Skew-resistant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import materialise_with_count, get_parallelism

# Size each salt bucket at a fraction of a task's even share, as several may hash to the same task.
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    No broadcast hint is used, since every table grows with the data. Spark broadcasts a side that
    is small enough, and otherwise splits skewed partitions across tasks. That skew optimisation
    only applies if the join reads two dedicated shuffles and no later step relies on its
    partitioning, so it fails next to an aggregation on the same key. Adding the key's hash to the
    join keys gives the join a partitioning that no other operator shares.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"The keys {mismatched} must have one type on both sides to hash alike"
        )
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like :func:`lookup_join`, but find hot keys by row count and salt them before shuffling.

    Spark's skew handling requires adaptive execution and measures compressed bytes, which
    understate the rows of a repeated key. Here each hot key, including null, gets salt buckets in
    proportion to its row count, and its lookup rows are replicated to every bucket. The salt is
    derived from the ``spread_by`` columns, or else the input partition, so it is stable on retry.

    Counting takes an extra scan of ``df``, unless ``lookup_df`` is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the table's copies")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    total_salts = _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    heavy_hitters = find_heavy_hitters(
        df.select(key_hash.alias("_hot")), ["_hot"], total_salts
    )
    hot_keys, n_hot_keys = materialise_with_count(
        heavy_hitters.filter("row_count > 1").selectExpr(
            "_hot", f"ceil(share * {total_salts}) AS _lanes"
        )
    )
    if not n_hot_keys:
        return lookup_join(df, lookup_df, keys, how)

    def with_salt(side: DataFrame, salt: str) -> DataFrame:
        # Safe to broadcast: fewer than ``total_salts`` keys can be hot, regardless of data size.
        joined = side.withColumn("_hot", key_hash).join(
            F.broadcast(hot_keys), "_hot", "left"
        )
        return (
            joined.fillna(1, "_lanes")
            .withColumn("_lane", F.expr(salt))
            .drop("_hot", "_lanes")
        )

    salt_source = ", ".join(spread_by) or "spark_partition_id()"
    salted = with_salt(df, f"pmod(xxhash64({salt_source}), _lanes)")
    replicated = with_salt(lookup_df, "explode(sequence(0L, _lanes - 1))")
    return lookup_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], divisor: int) -> DataFrame:
    """Return ``row_count`` and ``share`` for each key with over ``1 / divisor`` of all rows."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    total_rows = counts.agg(F.sum("row_count")).scalar()
    return (
        counts.withColumn("all_rows", total_rows)
        .filter(f"row_count > all_rows DIV {divisor}")
        .selectExpr(*keys, "row_count", "row_count / all_rows AS share")
    )


def join_within_days(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    date_cols: tuple[str, str],
    max_days: int,
) -> DataFrame:
    """Join rows with equal keys whose ``date_cols`` (left, right) are at most ``max_days`` apart.

    Adds ``day_shift``, the right date minus the left. Dates are bucketed by the width of the
    tolerance window, so a left row probes at most two buckets instead of its key's full history.
    """
    left_date, right_date = date_cols

    def to_bucket(date_col: str, offset: int = 0) -> str:
        return f"floor((unix_date({date_col}) + {offset}) / {2 * max_days + 1})"

    buckets = f"explode(sequence({to_bucket(left_date, -max_days)}, {to_bucket(left_date, max_days)}))"
    return (
        lookup_join(
            left.withColumn("_span", F.expr(buckets)),
            right.withColumn("_span", F.expr(to_bucket(right_date))),
            [*on, "_span"],
        )
        .withColumn("day_shift", F.datediff(right_date, left_date))
        .filter(f"abs(day_shift) <= {max_days}")
        .drop("_span")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
