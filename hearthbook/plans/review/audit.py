"""Audit the review sheet: cell-level edit history, and rows or cells that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import first_per_key
from hearthbook.operators.ordered import with_previous_row
from hearthbook.sources.review_grid import (
    CELL_PARSERS,
    REVIEW_HEADINGS,
    parse_grid_rows,
)
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import REVIEW_ROWS

_CELL_PROBLEMS = {"Date": "bad_date", "Amount": "bad_amount", "Complete": "bad_flag"}
_AUDITED_HEADINGS = ("Date", "Amount", "Category", "Complete")


def review_grid_problems(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return, per sheet row, each problem that makes the import drop the row or ignore a cell."""
    return find_grid_problems(
        parse_grid_rows(Warehouse(spark, data_dir, work_dir).read(REVIEW_ROWS))
    )


def edit_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one row per cell that changed since the previous pull containing the same key."""
    return find_cell_changes(
        parse_grid_rows(Warehouse(spark, data_dir, work_dir).read(REVIEW_ROWS))
    )


def find_grid_problems(grid: DataFrame) -> DataFrame:
    """Find ragged rows, blank or duplicate keys, and unparseable cells in the header's columns."""
    duplicate_keys = (
        grid.filter("reason IS NULL")
        .groupBy("pull_id", "txn_id")
        .agg(F.expr("min(row_no) AS first_no"), F.expr("max(row_no) AS last_no"))
        .filter("first_no < last_no")
    )
    key = F.col("txn_id")
    checks = [
        ("cell_count", F.expr("reason = 'cell_count'"), F.lit(None).cast("STRING")),
        (
            "blank_key",
            F.expr("reason = 'blank_key' AND array_contains(header, 'Key')"),
            key,
        ),
        ("repeated_key", F.expr("reason IS NULL AND row_no < last_no"), key),
    ]
    for heading, problem in _CELL_PROBLEMS.items():
        column = REVIEW_HEADINGS[heading]
        has_cell = F.expr(
            f"NOT reason <=> 'cell_count' AND array_contains(header, '{heading}')"
        )
        is_unparseable = CELL_PARSERS[column](F.col(column)).isNull()
        checks.append((problem, has_cell & is_unparseable, F.col(column)))

    problem_structs = [
        F.when(
            condition,
            F.struct(F.lit(problem).alias("problem"), cell.alias("cell_text")),
        )
        for problem, condition, cell in checks
    ]
    return (
        lookup_join(grid, duplicate_keys, ["pull_id", "txn_id"], "left")
        .select("pull_id", "row_no", "tab_name", F.inline(F.array(*problem_structs)))
        .filter("problem IS NOT NULL")
        .select("pull_id", "row_no", "problem", "tab_name", "cell_text")
        .distinct()
    )


def find_cell_changes(grid: DataFrame) -> DataFrame:
    """Return the old and new text of date, amount, category and flag cells edited between pulls."""
    columns = [REVIEW_HEADINGS[heading] for heading in _AUDITED_HEADINGS]
    snapshots = first_per_key(
        grid.filter("reason IS NULL"), ["txn_id", "pull_id"], [F.desc("row_no")]
    )
    snapshots = snapshots.select("txn_id", "pull_id", "pulled_at", *columns)
    stack_args = ", ".join(
        f"'{heading}', before.{column}, {column}"
        for heading, column in zip(_AUDITED_HEADINGS, columns)
    )
    return (
        with_previous_row(snapshots, ["txn_id"], "pull_id", columns, "before")
        .filter("before IS NOT NULL")
        .selectExpr(
            "txn_id",
            "pull_id",
            f"stack({len(columns)}, {stack_args}) AS (field_name, old_value, new_value)",
            "pulled_at",
        )
        .filter("NOT old_value <=> new_value")
    )
