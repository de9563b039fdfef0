"""Cluster spelling variants of descriptions, and group ids that refer to the same account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.components import with_component
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.overlap import link_by_three_shared_items
from hearthbook.operators.spelling import link_within_two_edits
from hearthbook.session import materialise, tidy
from hearthbook.sources.accounts import PARENT, with_parent
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, LEDGER, RAW_TXNS


@tidy
def description_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each ledger description with its spelling cluster, for bulk labelling."""
    return find_spelling_clusters(Warehouse(spark, data_dir, work_dir).read(LEDGER))


@tidy
def relinked_account_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each account to a group of ids that are probably the same relinked account."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return find_account_groups(warehouse.read(RAW_TXNS), warehouse.read(ACCOUNT_INFO))


def find_spelling_clusters(ledger: DataFrame) -> DataFrame:
    """Find connected components of descriptions linked by an edit distance of at most two.

    Each cluster is named after its most frequent description.
    """
    name_counts = materialise(
        ledger.filter("txn_name IS NOT NULL")
        .groupBy("txn_name")
        .agg(F.expr("count(*) row_count"))
    )
    edges = link_within_two_edits(name_counts.selectExpr("txn_name AS text"))
    components = materialise(with_component(name_counts, "txn_name", edges))
    clusters = components.groupBy("component").agg(
        F.expr("min_by(txn_name, (-row_count, txn_name)) AS cluster_name"),
        F.expr("count(*) AS cluster_size"),
    )
    return lookup_join(components, clusters, "component").drop("component")


def find_account_groups(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find connected components of accounts that share a parent and at least three transactions.

    Transactions are matched on date, name and amount.
    """
    match_columns = ["txn_date", "txn_name", "txn_amount"]
    distinct_txns = txns.select("account_id", *match_columns).dropna().distinct()
    account_items = with_parent(distinct_txns, accounts).select(
        F.col("account_id").alias("holder"),
        F.struct(PARENT, *match_columns).alias("item"),
    )
    edges = link_by_three_shared_items(account_items)
    components = materialise(
        with_component(accounts.select("account_id"), "account_id", edges)
    )
    groups = components.groupBy("component").agg(
        F.expr("min(account_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(components, groups, "component").drop("component")
