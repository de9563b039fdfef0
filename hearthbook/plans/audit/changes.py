"""Track transaction changes across fetches, which the insert-only table does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.keyed import first_per_key
from hearthbook.operators.ordered import number_rows, with_previous_row
from hearthbook.session import repartition_small_scan, tidy
from hearthbook.sources import feed
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import FEED_RESPONSES, TOTAL_TYPE

_VERSIONED_COLUMNS = ["txn_date", "txn_name", "txn_amount"]


@tidy
def txn_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and return the version history of each posted transaction, as reported by the bank."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.save(
        "txn_versions", build_version_history(_read_transaction_items(warehouse))
    )


def pending_settlement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each pending charge with the posted transaction that settled it, if any."""
    return find_settlements(
        _read_transaction_items(Warehouse(spark, data_dir, work_dir))
    )


def build_version_history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of posted transactions.

    A version starts when an id is first posted and whenever its date, name or amount changes.
    """
    posted = items.filter("txn_id IS NOT NULL AND NOT pending")
    observations = first_per_key(
        posted, ["txn_id", "fetch_id"], feed.latest_in_fetch_order()
    ).selectExpr("txn_id", *_VERSIONED_COLUMNS, "fetch_id", "fetched_on AS create_dt")
    changes = (
        with_previous_row(
            observations, ["txn_id"], "fetch_id", _VERSIONED_COLUMNS, "before"
        )
        .filter(f"NOT before <=> ({', '.join(_VERSIONED_COLUMNS)})")
        .drop("before")
    )
    versions = number_rows(changes, ["txn_id"], ["fetch_id"], "version_no")
    next_versions = versions.filter("version_no > 1").selectExpr(
        "txn_id", "version_no - 1 AS version_no", "create_dt AS archive_dt"
    )
    return versions.join(next_versions, ["txn_id", "version_no"], "left").withColumns(
        {"version_no": F.expr("int(version_no)"), "is_current": F.isnull("archive_dt")}
    )


def find_settlements(items: DataFrame) -> DataFrame:
    """Match each pending charge to the first posted item that shares or references its id."""
    first_seen_expr = (
        "min((fetch_id, page_no, position, txn_id, txn_amount, fetched_on))"
    )
    return (
        items.filter("txn_id IS NOT NULL")
        .selectExpr(
            "*", "explode(array(txn_id, if(pending, NULL, pending_id))) AS charge"
        )
        .filter("charge IS NOT NULL")
        .groupBy("charge")
        .agg(
            F.expr(f"{first_seen_expr} FILTER (WHERE pending) AS held"),
            F.expr(f"{first_seen_expr} FILTER (WHERE NOT pending) AS posted"),
        )
        .filter("held IS NOT NULL")
        .selectExpr(
            "charge AS pending_id",
            "held.txn_amount AS pending_amount",
            "held.fetched_on AS first_seen",
            "posted.txn_id AS posted_id",
            "posted.txn_amount AS posted_amount",
            f"CAST(posted.txn_amount - held.txn_amount AS {TOTAL_TYPE}) AS amount_change",
            "datediff(posted.fetched_on, held.fetched_on) AS days_to_post",
        )
    )


def _read_transaction_items(warehouse: Warehouse) -> DataFrame:
    return feed.parse_transaction_items(
        repartition_small_scan(warehouse.read(FEED_RESPONSES))
    )
