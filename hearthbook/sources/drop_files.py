"""Parse CSV drop files into typed records, resolving columns from each file's header."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import (
    csv_fields,
    split_csv_records,
    find_column_index,
)
from hearthbook.sources.warehouse import Warehouse

# Sort key that orders records by arrival.
ARRIVAL_ORDER = ("file_id", "record_no")

# Per data record: whether its field count matches the header, and its raw values at ``positions``.
_LINES = """transform(slice(arrays_zip(records, fields), 2, size(records)), line -> struct(
    size(line.fields) = size(header) AS fits,
    transform(positions, at -> nullif(get(line.fields, at), '')) AS texts,
    struct(line.records AS record {more}) AS kept
))"""

_OTHER_FIELDS = """map_from_entries(filter(
    transform(header, (heading, at) -> (heading, get(line.fields, at))),
    (entry, at) -> NOT array_contains(positions, at) AND array_position(header, header[at]) = at + 1
))"""


@dataclass(frozen=True)
class Field:
    """Parsing and validation rules for one CSV column.

    ``heading`` defaults to the column name. A record is rejected if the field is ``required`` but
    empty, or if ``parse`` returns null for a non-empty value.
    """

    heading: Column | str | None = None
    parse: Callable[[Column], Column] | None = None
    required: bool = False


def filter_files_by_path(files: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose path matches a pattern such as ``income/{owner_name}/*.csv``.

    ``*`` and ``{column}`` match non-empty text within a path segment; the latter adds it as a column.
    """
    wildcard = r"\*|\{(\w+)\}"
    literal_parts = re.split(wildcard, pattern)[::2]
    regex = r"\A" + "([^/]+)".join(map(re.escape, literal_parts)) + r"\z"
    path_columns = {
        name: F.regexp_extract("file_path", regex, group)
        for group, name in enumerate(re.findall(wildcard, pattern), start=1)
        if name
    }
    path = F.col("file_path")
    return files.filter(
        path.startswith(literal_parts[0]) & path.rlike(regex)
    ).withColumns(path_columns)


def read_records(
    files: DataFrame, fields: Mapping[str, Field], others_into: str | None = None
) -> DataFrame:
    """Parse ``files`` into one row per data record, with ``fields`` as columns.

    ``record_no`` starts at 0 in each file, or at ``first_record`` for a file part.
    Missing columns and empty fields are null. ``reason`` holds the rejection reason and is null
    for valid records. ``others_into`` names a map column that collects all undeclared fields.
    """

    def parse_fields(line: Column) -> Column:
        values = [
            (
                field.parse(line.texts[index]) if field.parse else line.texts[index]
            ).alias(name)
            for index, (name, field) in enumerate(fields.items())
        ]
        return line.withField("typed", F.struct(*values))

    file_columns = [column for column in files.columns if column != "file_text"]
    record_no_sql = "first_record + pos" if "first_record" in files.columns else "pos"
    headings = [
        name if field.heading is None else field.heading
        for name, field in fields.items()
    ]
    lines_sql = _LINES.format(
        more=f", {_OTHER_FIELDS} AS {others_into}" if others_into else ""
    )
    # Parse before the explode; otherwise every downstream filter would repeat the parsing.
    return (
        files.withColumn("records", split_csv_records("file_text"))
        .withColumn("fields", F.transform("records", csv_fields))
        .withColumn("header", F.get("fields", 0))
        .withColumn(
            "positions",
            F.array(*(find_column_index("header", name) for name in headings)),
        )
        .select(
            *file_columns, F.posexplode(F.transform(F.expr(lines_sql), parse_fields))
        )
        .selectExpr(
            *file_columns,
            f"{record_no_sql} record_no",
            "col.kept.*",
            "col.typed.*",
            _reject_reason_sql(fields),
        )
        .drop("first_record")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "record")


def quarantine_rejected(warehouse: Warehouse, name: str, records: DataFrame) -> None:
    """Quarantine rejected records with their raw text, source file and rejection reason."""
    rejected = records.filter("reason IS NOT NULL").select(
        *ARRIVAL_ORDER, "file_path", "reason", "record"
    )
    warehouse.quarantine(name, rejected, ARRIVAL_ORDER)


def _reject_reason_sql(fields: Mapping[str, Field]) -> str:
    """Build a CASE expression naming the first check that the exploded record ``col`` fails."""
    checks = ["WHEN NOT col.fits THEN 'field_count'"]
    for index, (name, field) in enumerate(fields.items()):
        raw_value = f"col.texts[{index}]"
        if field.required:
            checks.append(f"WHEN {raw_value} IS NULL THEN 'missing_{name}'")
        if field.parse:
            checks.append(
                f"WHEN {raw_value} IS NOT NULL AND col.typed.{name} IS NULL THEN 'bad_{name}'"
            )
    return f"CASE {' '.join(checks)} END AS reason"
