"""Row numbers, running totals, lag values and medians for groups of any size.

A standard window sends a whole group to one task. Here rows are range-partitioned into evenly
sized slices, the window runs within each slice, and a group that spans slices carries one partial
aggregate from each slice to the next. ``order_by`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthbook.session import materialise

Order = Sequence[Column | str]

_HELPER_COLUMNS = ("_group", "_slice", "_carried")


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order, n_slices: int | None = None
) -> DataFrame:
    """Range-partition and materialise rows with a ``_slice`` ID, for windows and ordered writes."""
    # Range boundaries are sampled, so materialise the rows to keep them stable across reads.
    return materialise(
        df.repartitionByRange(
            *([n_slices] if n_slices else []), *keys, *order_by
        ).withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1. With no keys, the table is one group."""
    sliced, window = _with_slice_carry(df, keys, order_by, F.count("*"), F.sum)
    row_number = F.row_number().over(window) + F.expr("coalesce(_carried, 0)")
    return sliced.withColumn(output_col, row_number).drop(*_HELPER_COLUMNS)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_expr`` per group, treating nulls as 0."""
    total = F.sum(F.expr(f"coalesce({value_expr}, 0)"))
    sliced, window = _with_slice_carry(df, keys, order_by, total, F.sum)
    local_sum = total.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.withColumn(
        output_col, local_sum + F.expr("coalesce(_carried, 0)")
    ).drop(*_HELPER_COLUMNS)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``columns`` as a struct, which is null for a group's first row."""
    values = F.struct(*columns)
    sliced, window = _with_slice_carry(
        df, keys, [order_col], F.max_by(values, order_col), F.last
    )
    return sliced.withColumn(
        output_col, F.coalesce(F.lag(values).over(window), "_carried")
    ).drop(*_HELPER_COLUMNS)


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median, using the lower middle value for an even count.

    ``histogram`` has one row per group and ``value_col`` value, with the value's ``row_count`` and
    the group's ``group_size``.
    """
    return (
        running_total(histogram, keys, [value_col], "row_count", "_reached")
        .filter(
            "2 * _reached >= group_size AND 2 * (_reached - row_count) < group_size"
        )
        .select(*keys, F.col(value_col).alias(output_col))
    )


def _with_slice_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    partial_agg: Column,
    combine: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Add ``_carried``, the combined partial aggregates of each group's preceding slices.

    Also returns the window to apply within each slice.
    """
    sliced = df if "_slice" in df.columns else assign_slices(df, keys, order_by)
    preceding = Window.partitionBy("_group").orderBy("_slice")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    carry_values = (
        sliced.groupBy("_group", "_slice")
        .agg(partial_agg.alias("_summary"))
        .select(
            "_group", "_slice", combine("_summary").over(preceding).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is at
    # most one row per shuffle partition.
    joined = sliced.join(F.broadcast(carry_values), ["_group", "_slice"], "left")
    return joined, Window.partitionBy("_slice", *keys).orderBy(*order_by)
