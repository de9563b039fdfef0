"""Detect purchases recorded under multiple ids, e.g. when a manual file overlaps the feed.

Two rows are near-duplicates if they have the same parent and amount, their dates are at most
``max_days`` apart, and one description is a prefix of the other, ignoring ASCII case. Rows that
match exactly on all four fields are first aggregated into one purchase. Matching then runs on
purchases, so a large group of exact duplicates costs no more than a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.text import fold_ascii_case
from hearthbook.operators.components import with_component
from hearthbook.operators.joins import join_within_days, lookup_join
from hearthbook.operators.keyed import deduplicate_by_txn_id
from hearthbook.period import POSTING_DAYS
from hearthbook.session import materialise, get_parallelism, tidy
from hearthbook.sources.accounts import PARENT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER

_CHARGE_KEY = [PARENT, "txn_amount"]
_PURCHASE_KEY = [*_CHARGE_KEY, "txn_date", "name"]

# Target rows per salt bucket. Salting spreads a heavily duplicated purchase across many tasks.
_COPIES_PER_SALT_BUCKET = 256


def near_duplicate_pairs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_days: int = POSTING_DAYS,
) -> DataFrame:
    """Return every pair of ledger ids that appear to record the same purchase."""
    return find_near_duplicate_pairs(
        Warehouse(spark, data_dir, work_dir).read(LEDGER), max_days
    )


@tidy
def duplicate_clusters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_days: int = POSTING_DAYS,
) -> DataFrame:
    """Cluster near-duplicates and flag one row to keep in each: confirmed first, then earliest."""
    return find_near_duplicate_clusters(
        Warehouse(spark, data_dir, work_dir).read(LEDGER), max_days
    )


def find_near_duplicate_pairs(
    ledger: DataFrame, max_days: int = POSTING_DAYS
) -> DataFrame:
    """Return one row per near-duplicate pair, without generating non-matching row pairs."""
    candidates = materialise(_get_candidate_rows(ledger))
    purchases = materialise(_aggregate_purchases(candidates))
    edges = _build_similarity_edges(purchases, max_days).withColumn(
        "lanes", F.expr(f"ceil(short_copies / {_COPIES_PER_SALT_BUCKET})")
    )
    purchase_txns = lookup_join(candidates, purchases, _PURCHASE_KEY)
    long_name_txns = lookup_join(
        purchase_txns.selectExpr("purchase", "txn_id", "account_id"), edges, "purchase"
    ).selectExpr("*", "explode(sequence(0L, lanes - 1)) AS lane")
    short_name_txns = purchase_txns.selectExpr(
        "purchase AS short_purchase",
        f"pmod(xxhash64(txn_id), ceil(copies / {_COPIES_PER_SALT_BUCKET})) AS lane",
        "txn_id AS short_id",
        "account_id AS short_account",
    )
    num_partitions = get_parallelism(ledger.sparkSession)
    salted_key = ["short_purchase", "lane"]
    return (
        long_name_txns.repartition(num_partitions, *salted_key)
        .join(short_name_txns.repartition(num_partitions, *salted_key), salted_key)
        .filter("purchase != short_purchase OR txn_id < short_id")
        .selectExpr(
            "least(txn_id, short_id) AS txn_id_a",
            "greatest(txn_id, short_id) AS txn_id_b",
            *_CHARGE_KEY,
            "abs(day_shift) AS days_apart",
            "account_id = short_account AS same_account",
        )
    )


def find_near_duplicate_clusters(
    ledger: DataFrame, max_days: int = POSTING_DAYS
) -> DataFrame:
    """Return one row per id in clusters of two or more, using the smallest id as ``cluster_id``."""
    candidates = materialise(_get_candidate_rows(ledger))
    purchases = materialise(_aggregate_purchases(candidates))
    edges = _build_similarity_edges(purchases, max_days).selectExpr(
        "purchase AS a", "short_purchase AS b"
    )
    components = materialise(with_component(purchases, "purchase", edges))
    clusters = (
        components.groupBy("component")
        .agg(
            F.expr("min(purchase) AS cluster_id"),
            F.expr("sum(copies) AS cluster_size"),
            F.expr("coalesce(min(first_confirmed_seq), min(first_seq)) AS kept_seq"),
        )
        .filter("cluster_size > 1")
    )
    return lookup_join(
        candidates, lookup_join(components, clusters, "component"), _PURCHASE_KEY
    ).selectExpr("txn_id", "cluster_id", "cluster_size", "seq = kept_seq AS is_kept")


def _get_candidate_rows(ledger: DataFrame) -> DataFrame:
    """Return the rows that share a parent and amount with at least one other row.

    ``lengths`` is a bitmask of the group's name lengths: bit n represents n, n + 64 and so on.
    """
    txns = materialise(
        deduplicate_by_txn_id(ledger)
        .filter("txn_name != ''")
        .dropna(subset=[*_CHARGE_KEY, "txn_date"])
        .select(
            "seq",
            "txn_id",
            "account_id",
            "txn_cat_flag",
            *_CHARGE_KEY,
            "txn_date",
            "txn_name",
        )
    )
    charge_groups = txns.groupBy(*_CHARGE_KEY).agg(
        F.expr("bit_or(shiftleft(1L, length(txn_name) % 64)) AS lengths"),
        F.expr("count(*) AS size"),
    )
    candidates = lookup_join(txns, charge_groups.filter("size > 1"), _CHARGE_KEY)
    return candidates.withColumn("name", fold_ascii_case("txn_name")).drop(
        "txn_name", "size"
    )


def _aggregate_purchases(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_PURCHASE_KEY, "lengths").agg(
        F.expr("min(txn_id) AS purchase"),
        F.expr("count(*) AS copies"),
        F.expr("min(seq) AS first_seq"),
        F.expr("min(seq) FILTER (WHERE txn_cat_flag) AS first_confirmed_seq"),
    )


def _build_similarity_edges(purchases: DataFrame, max_days: int) -> DataFrame:
    """Return one edge per matching pair of purchases, plus self-loops for those with duplicates.

    The prefix match runs as an equi-join: each name is truncated to every name length that occurs
    for the same parent and amount, and these prefixes are joined to the full names.
    """
    prefixes = (
        purchases.selectExpr("*", "explode(sequence(1, length(name))) AS cut")
        .filter("getbit(lengths, cut % 64) = 1")
        .withColumns(
            {"longer": F.expr("cut < length(name)"), "name": F.expr("left(name, cut)")}
        )
        .select("purchase", "longer", *_PURCHASE_KEY)
    )
    full_names = purchases.selectExpr(
        *_CHARGE_KEY,
        "name",
        "purchase AS short_purchase",
        "txn_date AS short_date",
        "copies AS short_copies",
    )
    return join_within_days(
        prefixes,
        full_names,
        [*_CHARGE_KEY, "name"],
        ("txn_date", "short_date"),
        max_days,
    ).filter(
        "longer OR purchase < short_purchase OR purchase = short_purchase AND short_copies > 1"
    )
