"""Forward-fill sparse observations from balance files into a daily balance per listed account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import period
from hearthbook.functions.money import signed_balance
from hearthbook.functions.parsing import calendar_date, plain_decimal
from hearthbook.operators.calendar import carry_forward
from hearthbook.operators.keyed import first_per_key, union_all
from hearthbook.session import (
    run_concurrently,
    materialise,
    repartition_small_scan,
    tidy,
)
from hearthbook.sources import drop_files
from hearthbook.sources.accounts import PARENT, get_listed_parents
from hearthbook.sources.drop_files import Field
from hearthbook.sources.warehouse import Warehouse, conform_to_schema, make_backup_label
from hearthbook.tables import ACCOUNT_REF, BALANCE_OBSERVATIONS, DROP_FILES

_BALANCE_FILES = "balances/{account_name_parent}/balance.csv"
_FIELDS = {
    "bal_date": Field("date", calendar_date, required=True),
    "balance": Field(parse=plain_decimal, required=True),
}


@tidy
def filled_balances(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = period.BALANCE_FILES_START,
    as_of: date = period.AS_OF,
) -> DataFrame:
    """Read all balance files, then save and return each listed account's daily balance."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return store_filled_balances(
        warehouse,
        repartition_small_scan(warehouse.read(DROP_FILES)),
        start,
        as_of,
        as_of,
    )


def store_filled_balances(
    warehouse: Warehouse, files: DataFrame, start: date, as_of: date, run_date: date
) -> DataFrame:
    """Insert new observations from ``files``, then forward-fill the period from the stored ones.

    Observations are stored regardless of date and separately from the filled balances, so a
    late-arriving file can still close a gap and a later run can fill a different period.
    """
    period.check_period(start, as_of)
    accounts = get_listed_parents(warehouse.read(ACCOUNT_REF))
    records = materialise(balance_records(files))
    observations = get_signed_observations(
        drop_files.filter_valid_records(records), accounts
    )
    backup_label = make_backup_label("import", run_date)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_new(BALANCE_OBSERVATIONS, observations, backup_label),
        lambda: drop_files.quarantine_rejected(warehouse, "balance_files", records),
    )
    stored = warehouse.read(BALANCE_OBSERVATIONS).filter(
        F.col("bal_date").between(start, as_of)
    )
    return warehouse.save(
        "filled_balances", forward_fill_balances(stored, accounts, start), backup_label
    )


def balance_records(files: DataFrame) -> DataFrame:
    """Parse and validate balance file records, taking the account from the folder name."""
    return drop_files.read_records(
        drop_files.filter_files_by_path(files, _BALANCE_FILES), _FIELDS
    )


def get_signed_observations(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the first record per listed account and day, with credit card debt made negative."""
    deduplicated = first_per_key(
        records, BALANCE_OBSERVATIONS.key, drop_files.ARRIVAL_ORDER
    )
    signed = deduplicated.join(accounts, PARENT).withColumn(
        "balance", signed_balance("balance", "balance_type = 'CC'")
    )
    return conform_to_schema(signed, BALANCE_OBSERVATIONS)


def forward_fill_balances(
    observations: DataFrame, accounts: DataFrame, start: date
) -> DataFrame:
    """Forward-fill each account's daily balance from ``start`` to the latest observation overall.

    The balance is null before an account's own first observation.
    """
    start_rows = accounts.select(PARENT, F.lit(start).alias("bal_date"))
    changes = (
        union_all([observations, start_rows])
        .join(accounts, PARENT)
        .repartition(PARENT)
        .groupBy(PARENT, "balance_type", "bal_date")
        .agg(F.max("balance").alias("balance"))
    )
    end_date = observations.agg(F.max("bal_date")).scalar()
    return carry_forward(changes, [PARENT], "bal_date", end_date).selectExpr(
        PARENT,
        "bal_date",
        "balance_type",
        "balance",
        "balance IS NOT NULL AND bal_date = changed_on AS observed",
    )
