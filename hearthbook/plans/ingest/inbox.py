"""Load a folder of raw files into the input tables, for users who do not have those tables yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import union_all, unseen
from hearthbook.operators.ordered import number_rows
from hearthbook.session import run_concurrently, resolve_hadoop_path, tidy
from hearthbook.sources import inbox
from hearthbook.sources.sheets import with_full_tab_names
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import (
    ACCOUNT_REF,
    BLOCKLIST,
    DROP_FILES,
    FEED_RESPONSES,
    FEED_SOURCES,
    REVIEW_ROWS,
    Table,
)

SHEET_FILES = DROP_FILES.named("sheet_files")

_ROW_TEXT = "array_join(cells, '|', '')"

# Summary expressions per landing table: kind, delivery id, item name, item number, time and text.
_LANDING_TABLE_SPECS = (
    (
        FEED_RESPONSES,
        "'feed'",
        "fetch_id",
        "feed_kind",
        "page_no",
        "fetched_at",
        "response_body",
    ),
    (DROP_FILES, "'file'", "file_id", "file_path", "0", "landed_at", "file_text"),
    (REVIEW_ROWS, "'tab'", "pull_id", "tab_name", "row_no", "pulled_at", _ROW_TEXT),
)


@tidy
def land_inbox(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new files from the inbox ``data_dir`` into the input tables and return a summary.

    All inputs are optional, and source files are never modified:

    - ``feed/``: responses as JSON lines.
    - ``uploads/`` with its manifest ``uploads.json``, from a service that assigns file ids; or
      ``drop/``, for manually added files, where a modified file counts as a new one.
    - ``pulls/``: tabs pulled programmatically; or ``sheets/<tab>/``: tabs exported manually.
    - ``feed_sources.csv``, ``account_ref.csv`` and ``blocklist.csv``, which overwrite their tables.

    The summary has the byte length and SHA-256 of each response, file and sheet row landed so far.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    file_system, root = resolve_hadoop_path(spark, warehouse.data_dir)
    names = (status.getPath().getName() for status in file_system.listStatus(root))
    paths = {name: f"{data_dir}/{name}" for name in names}
    for automated_source, manual_source in (
        ("uploads.json", "drop"),
        ("pulls", "sheets"),
    ):
        if automated_source in paths and manual_source in paths:
            raise ValueError(
                f"{automated_source} and {manual_source} would give out the same ids; use only one"
            )

    def insert_new_rows(table: Table, df: DataFrame) -> None:
        warehouse.insert_new(table, df.dropDuplicates(list(table.key)))

    def land_responses() -> None:
        if "feed" in paths:
            insert_new_rows(FEED_RESPONSES, inbox.read_responses(spark, paths["feed"]))

    def land_files_and_tabs() -> None:
        if "uploads.json" in paths:
            insert_new_rows(
                DROP_FILES,
                inbox.read_uploads(spark, paths["uploads.json"], paths.get("uploads")),
            )
        if "drop" in paths:
            _land_files(
                warehouse, DROP_FILES, inbox.read_files(spark, paths["drop"], "*")
            )
        if "pulls" in paths:
            insert_new_rows(REVIEW_ROWS, inbox.read_pulls(spark, paths["pulls"]))
        if "sheets" in paths:
            _land_sheets(warehouse, paths["sheets"])

    for table in (FEED_SOURCES, ACCOUNT_REF, BLOCKLIST):
        if path := paths.get(f"{table.name}.csv"):
            warehouse.replace(table, inbox.read_reference_csv(spark, path, table))
    run_concurrently(spark, land_responses, land_files_and_tabs)
    return summarise_landed_rows(warehouse)


def summarise_landed_rows(warehouse: Warehouse) -> DataFrame:
    """List each row of the three landing tables with the byte length and SHA-256 of its text."""
    metadata_columns = ["kind", "delivery_id", "item_name", "item_no", "arrived_at"]
    landed = union_all(
        warehouse.read(table).selectExpr(*exprs).toDF(*metadata_columns, "text")
        for table, *exprs in _LANDING_TABLE_SPECS
    )
    text_summary_exprs = (
        "bigint(octet_length(text)) AS byte_count",
        "sha2(text, 256) AS text_digest",
    )
    return landed.selectExpr(*metadata_columns, *text_summary_exprs)


def _land_sheets(warehouse: Warehouse, folder: str) -> None:
    _land_files(warehouse, SHEET_FILES, inbox.read_files(warehouse.spark, folder))
    loaded_ids = warehouse.read(REVIEW_ROWS).selectExpr("pull_id AS file_id")
    new_files = unseen(warehouse.read(SHEET_FILES), loaded_ids, ["file_id"])
    tab_names = warehouse.read(ACCOUNT_REF).selectExpr(
        "explode(array(account_sheet, owner_name))"
    )
    warehouse.append(
        REVIEW_ROWS, with_full_tab_names(inbox.to_review_rows(new_files), tab_names)
    )


def _land_files(warehouse: Warehouse, table: Table, files: DataFrame) -> None:
    """Append new files, assigning ids in landing order above the highest file or pull id so far."""
    key_columns = ["landed_at", "file_path"]
    existing_files = warehouse.read(table)
    used_ids = existing_files.select("file_id").union(
        warehouse.read(REVIEW_ROWS).select("pull_id")
    )
    max_id = used_ids.selectExpr("coalesce(max(file_id), 0)").scalar()
    new_files = unseen(files.drop("size"), existing_files, key_columns)
    numbered = number_rows(new_files, [], key_columns, "file_id")
    warehouse.append(table, numbered.withColumn("file_id", F.col("file_id") + max_id))
