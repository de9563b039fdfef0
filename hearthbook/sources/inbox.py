"""Read raw files from any Hadoop file system as the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import (
    csv_fields,
    split_csv_records,
    nullable_csv_fields,
    find_column_index,
)
from hearthbook.functions.parsing import SHEET_EPOCH, calendar_date
from hearthbook.session import resolve_hadoop_path
from hearthbook.sources.drop_files import Field, read_records
from hearthbook.sources.review_grid import REVIEW_HEADINGS
from hearthbook.sources.sheets import tab_name
from hearthbook.sources.warehouse import conform_to_schema
from hearthbook.tables import DROP_FILES, FEED_RESPONSES, REVIEW_ROWS, Table


def read_files(
    spark: SparkSession, path: str, glob_pattern: str = "*.csv"
) -> DataFrame:
    """Read each file at or below ``path`` as a row with its landing time, relative path and text.

    Spark skips empty and hidden files.
    """
    file_system, root = resolve_hadoop_path(spark, path)
    prefix_len = len(file_system.makeQualified(root).toString()) + 1
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path, pathGlobFilter=glob_pattern).selectExpr(
        "modificationTime AS landed_at",
        f"substr(path, {prefix_len + 1}) AS file_path",
        "length AS size",
        "make_valid_utf8(string(content)) AS file_text",
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read feed responses from JSON Lines files with the ``feed_responses`` schema.

    A body may be JSON or arbitrary text. A malformed envelope is a fetcher bug and fails the read.
    """
    return _read_json_lines(spark, folder, FEED_RESPONSES.ddl)


def read_uploads(
    spark: SparkSession, manifest_path: str, folder: str | None
) -> DataFrame:
    """Read the fully uploaded files in ``folder`` as ``drop_files`` rows.

    ``manifest_path`` holds JSON Lines with each file's ``file_id``, ``file_path``, ``landed_at``,
    ``stored_as`` name and ``size`` in bytes. This allows repeated uploads to the same path, ingests
    empty and hidden files, and defers partially copied files to a later run.
    """
    envelope = DROP_FILES.only("file_id", "landed_at", "file_path")
    manifest = _read_json_lines(
        spark, manifest_path, envelope.plus(stored_as="STRING", size="BIGINT").ddl
    )
    empty_files = manifest.filter("size = 0").selectExpr(
        *envelope.columns, "'' AS file_text"
    )
    if folder is None:
        return empty_files
    contents = read_files(spark, folder, "*").selectExpr(
        "file_path AS stored_as", "size", "file_text"
    )
    return (
        manifest.join(contents, ["stored_as", "size"])
        .select(DROP_FILES.columns)
        .union(empty_files)
    )


def read_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``review_rows`` from CSV records holding the metadata columns followed by the cells.

    Cell values are left unparsed. A malformed number or timestamp in the metadata fails the read.
    """
    *metadata_columns, cells_column = REVIEW_ROWS.columns
    metadata_exprs = [
        f"fields[{index}] AS {column}" for index, column in enumerate(metadata_columns)
    ]
    fields = F.explode(
        F.transform(split_csv_records("file_text"), nullable_csv_fields)
    ).alias("fields")
    records = read_files(spark, folder).select(fields)
    cells_expr = (
        f"slice(fields, {len(metadata_columns) + 1}, size(fields)) AS {cells_column}"
    )
    return conform_to_schema(
        records.selectExpr(*metadata_exprs, cells_expr), REVIEW_ROWS
    )


def read_reference_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a manually maintained CSV as ``table``, in line order. Fail on any invalid line."""
    fields = {
        column: Field(parse=lambda text, data_type=data_type: text.try_cast(data_type))
        for column, data_type in table.types.items()
        if column != "seq"
    }
    validated_df = read_records(read_files(spark, path), fields).filter(
        f"assert_true(reason IS NULL, concat('{table.name}: ', reason, ' in ', record)) IS NULL"
    )
    return conform_to_schema(validated_df.withColumnRenamed("record_no", "seq"), table)


def to_review_rows(files: DataFrame) -> DataFrame:
    """Convert tabs exported as CSV to review rows, using each ``file_id`` as the ``pull_id``.

    The tab name comes from the folder. Dates exported as text are converted back to serial numbers.
    """
    num_columns = len(REVIEW_HEADINGS)

    def restore_serial_date(cell, position):
        serial = F.datediff(calendar_date(cell), F.lit(SHEET_EPOCH)).cast("STRING")
        return F.coalesce(F.when(position == F.col("date_position"), serial), cell)

    folder = F.regexp_extract("file_path", r"\A(?:tab=)?([^/]*)", 1)
    header = F.expr(f"get(filter(grid, cells -> size(cells) = {num_columns}), 0)")
    return (
        files.withColumn(
            "grid", F.transform(split_csv_records("file_text"), csv_fields)
        )
        .withColumn("date_position", find_column_index(header, "Date"))
        .selectExpr("*", "posexplode(grid) AS (place, cells)")
        .select(
            F.col("file_id").alias("pull_id"),
            F.expr("place + 1 AS row_no"),
            tab_name(folder).alias("tab_name"),
            F.col("landed_at").alias("pulled_at"),
            F.transform("cells", restore_serial_date).alias("cells"),
        )
    )


def _read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.options(
        mode="FAILFAST", timeZone="UTC", recursiveFileLookup=True
    ).json(path)
