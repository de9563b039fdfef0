"""Ingest one manual accounts file and one manual transactions file on demand."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import last_seq
from hearthbook.plans.cycles.stages import Run
from hearthbook.plans.ingest.manual import store_account_files, store_txn_files
from hearthbook.plans.ledger.build import build_ledger
from hearthbook.sources.accounts import join_on_account
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, DROP_FILES, LEDGER, RAW_TXNS

logger = logging.getLogger(__name__)

# Fixed input paths used by ``load_named_files``.
ACCOUNT_FILE = "manual/accounts/manual_500.csv"
TXN_FILE = "manual/txns/manual_500_0.csv"

_BACKUP = "before_named_files"


def load_named_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ``load_files`` with ``ACCOUNT_FILE`` and ``TXN_FILE``."""
    return load_files(spark, data_dir, work_dir, ACCOUNT_FILE, TXN_FILE)


def load_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    account_file: str | None = None,
    txn_file: str | None = None,
) -> DataFrame:
    """Ingest only the given files, build the ledger, and return the new ledger rows.

    If a path has several versions, the latest is used. Missing files are logged and recorded in
    ``quarantine/named_files``. ``entered_by`` is ``txn_file`` for transactions ingested by this
    run, ``account_file`` for existing ones whose account was just added, and otherwise ``stored``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)

    def load_file(
        store_fn: Callable[[Warehouse, DataFrame], DataFrame], path: str | None
    ) -> None:
        if path is None:
            return
        versions = warehouse.read(DROP_FILES).filter(F.col("file_path") == path)
        latest_file_id = versions.agg(F.max("file_id")).first()[0]
        if latest_file_id is None:
            logger.warning("No file was dropped at %s", path)
            missing = spark.createDataFrame(
                [(path, "no_such_file")], ["file_path", "reason"]
            )
            warehouse.quarantine("named_files", missing, ["file_path"])
        else:
            store_fn(warehouse, versions.filter(F.col("file_id") == latest_file_id))

    target_tables = (ACCOUNT_INFO, RAW_TXNS, LEDGER)
    run = Run(warehouse, "named_files")
    run.stage(
        "back up",
        *(partial(warehouse.back_up, table, _BACKUP) for table in target_tables),
    )
    run.stage(
        f"accounts of {account_file}",
        partial(load_file, store_account_files, account_file),
    )
    run.stage(
        f"transactions of {txn_file}", partial(load_file, store_txn_files, txn_file)
    )
    build_ledger(spark, data_dir, warehouse.work_dir)
    run.finish()
    return _get_imported_txns(warehouse)


def _get_imported_txns(warehouse: Warehouse) -> DataFrame:
    new_raw, new_ledger = (
        warehouse.read(table).filter(
            F.col("seq") > last_seq(warehouse.read(table, _BACKUP))
        )
        for table in (RAW_TXNS, LEDGER)
    )
    flagged = new_ledger.join(
        new_raw.selectExpr("txn_id", "true AS is_loaded"), "txn_id", "left"
    )
    known_ids = warehouse.read(ACCOUNT_INFO, _BACKUP).selectExpr(
        "account_id", "true AS was_known"
    )
    return join_on_account(flagged, known_ids, "account_id", "left").selectExpr(
        *new_ledger.drop("seq").columns,
        "if(is_loaded, 'txn_file', if(was_known, 'stored', 'account_file')) AS entered_by",
    )
