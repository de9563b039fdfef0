"""Helpers to write test tables, query them with SQL, and compare results ignoring row order."""

from __future__ import annotations

import csv
import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthbook import tables
from hearthbook.sources.sheets import Sheet
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import Table

INPUT_TABLES = (
    tables.FEED_SOURCES,
    tables.ACCOUNT_REF,
    tables.BLOCKLIST,
    tables.FEED_RESPONSES,
    tables.DROP_FILES,
    tables.REVIEW_ROWS,
    *tables.STORED_TABLES,
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    tables.MONEY_TYPE: pa.decimal128(18, 2),
}

_TEXT_PARSERS = {
    "DATE": date.fromisoformat,
    "TIMESTAMP": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
    tables.MONEY_TYPE: Decimal,
}

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, parsing date, timestamp and money strings. ``seq`` defaults to the row number."""

    def parse_value(value, kind):
        return (
            _TEXT_PARSERS[kind](value)
            if isinstance(value, str) and kind in _TEXT_PARSERS
            else value
        )

    numbered_rows = [{"seq": seq, **row} for seq, row in enumerate(rows, start=1)]
    return pa.table(
        {
            column: pa.array(
                [parse_value(row.get(column), kind) for row in numbered_rows],
                _ARROW_TYPES[kind],
            )
            for column, kind in table.types.items()
        }
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        arrow_table = build_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_feed_response(
    fetch_id: int, kind: str, body, page_no: int = 0, **overrides
) -> dict:
    """Build a January 2024 feed response. A list ``body`` is serialised as JSON, keyed by ``kind``."""
    return {
        "fetch_id": fetch_id,
        "source_name": "P",
        "feed_kind": kind,
        "page_no": page_no,
        "fetched_at": "2024-01-05T23:30:00",
        "window_start": "2024-01-01",
        "window_end": "2024-01-31",
        "response_body": json.dumps({kind: body}) if isinstance(body, list) else body,
        **overrides,
    }


def item(txn_id: str | None, amount: float, **overrides) -> dict:
    """Build a transaction in the feed's payload format."""
    defaults = {"account_id": "a1", "date": "2024-01-02", "name": "CAFE 9"}
    return {"transaction_id": txn_id, "amount": amount, **defaults, **overrides}


def make_drop_file_rows(text_by_path: Mapping[str, str]) -> list[dict]:
    """Build ``drop_files`` rows from file paths and contents, assigning IDs in mapping order."""
    return [
        {
            "file_id": n,
            "landed_at": "2024-01-05T12:00:00",
            "file_path": path,
            "file_text": text,
        }
        for n, (path, text) in enumerate(text_by_path.items(), start=1)
    ]


def make_review_rows(pull_id: int, grid: Iterable[list[str]]) -> list[dict]:
    """Build ``review_rows`` records for a single pull of a sheet tab."""
    return [
        {"pull_id": pull_id, "row_no": n, "cells": cells}
        for n, cells in enumerate(grid)
    ]


def read_sheet(folder: Path | str) -> list[list[str]]:
    """Read the CSV files in ``folder`` in filename order and return one header plus all data rows."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        rows = (rows or [header]) + data_rows
        assert header == rows[0]
    return rows


def read_tabs(warehouse: Warehouse, sheet_name: str) -> dict[str, list[list[str]]]:
    """Return the rows of each tab in a published sheet, keyed by tab name."""
    tabs_df = Sheet(sheet_name, {}, {}, tab="name").tabs(warehouse)
    return {tab.name: read_sheet(tab.folder) for tab in tabs_df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
    return connection


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns as sorted tuples, with dates and decimals as strings to compare with literals."""

    def to_literal(value):
        return str(value) if isinstance(value, date | Decimal) else value

    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted((tuple(map(to_literal, row)) for row in rows), key=_nulls_first_key)


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset for order-independent comparison."""
    return _to_row_multiset(df.columns, zip(*df.toArrow().to_pydict().values()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match the SQL result, and return the row count."""
    connection = connect(data_dir)
    result = connection.sql(sql)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert df.dtypes == list(zip(result.columns, expected_types)), (
        df.dtypes,
        expected_types,
    )
    actual = collect_row_multiset(df)
    expected = _to_row_multiset(result.columns, result.fetchall())
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} extra rows, such as {sorted(extra, key=_nulls_first_key)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=_nulls_first_key)[:3]}"
    )
    return actual.total()


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _to_row_multiset(columns: list[str], rows: Iterable[tuple]) -> Counter:
    def normalise_value(column, value):
        if column == "raw_data" and value is not None and value.startswith("{"):
            return _canonicalise_json(value)
        if isinstance(value, float):
            return f"{value + 0.0:.11g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalise_value, columns, row)) for row in rows)


def _canonicalise_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except ValueError:
        return text
