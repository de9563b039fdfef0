"""Count the records that the imports would reject, without importing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import union_all
from hearthbook.plans.balances.filled import balance_records
from hearthbook.plans.categories.training import history_records
from hearthbook.plans.ingest.manual import manual_account_records, manual_txn_records
from hearthbook.plans.statements.income import income_records
from hearthbook.plans.statements.layouts import statement_records
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import DROP_FILES

_READERS = (
    statement_records,
    income_records,
    balance_records,
    manual_txn_records,
    manual_account_records,
    history_records,
)


def rejected_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the rejected record count and first record number per drop file and reason.

    Each record is counted under the first validation check that it fails.
    """
    files = Warehouse(spark, data_dir, work_dir).read(DROP_FILES)
    group_keys = ["file_id", "file_path", "reason"]
    return (
        union_all(reader(files).select(*group_keys, "record_no") for reader in _READERS)
        .filter("reason IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(record_no) AS first_record_no"),
        )
    )
