"""Merge-on-read: apply an append-only change log to a table's base rows at query time.

Changes are scattered across a table's history, so copy-on-write would rewrite nearly every file.
Storing them separately costs only a write of the changes themselves, plus a join that Spark
broadcasts as long as the change log is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.keyed import first_per_key
from hearthbook.tables import ChangeSpec


def apply_latest_changes(
    df: DataFrame, changes: DataFrame, spec: ChangeSpec, may_repeat: bool
) -> DataFrame:
    """Apply the change with the highest ``revision`` to each row of ``df``.

    A change holds new values for all mutable columns, so a null overwrites the existing value.
    ``may_repeat`` indicates whether a row can have more than one change.
    """
    keys = list(spec.on)
    update_cols = [
        column for column in spec.columns or df.columns if column in df.columns
    ]
    if not update_cols:
        return df
    if may_repeat:
        changes = first_per_key(changes, keys, [F.desc("revision")])
    if not spec.columns:
        unchanged = df.join(changes, keys, "left_anti")
        return unchanged.select(df.columns).union(changes.select(df.columns))
    joined = df.join(
        changes.select(*keys, F.struct(*update_cols).alias("_new")), keys, "left"
    )
    updates = {
        column: F.expr(f"if(_new IS NULL, {column}, _new.{column})")
        for column in update_cols
    }
    return joined.withColumns(updates).select(df.columns)
