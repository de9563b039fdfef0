"""Data skew tests with groups of identical rows too large for a pairwise join to finish."""

import pytest

from hearthbook.operators.neighbours import GramIndex
from hearthbook.plans.categories.evaluate import find_suspect_labels
from hearthbook.plans.categories.label_index import as_examples
from hearthbook.plans.categories.predict import with_predictions
from hearthbook.plans.cleanup.groups import find_account_groups
from hearthbook.plans.cleanup.near_duplicates import (
    find_near_duplicate_clusters,
    find_near_duplicate_pairs,
)
from hearthbook.plans.reports.cash_flow import find_transfer_pairs
from hearthbook.plans.statements.reconcile import match_lines_to_ledger
from hearthbook.session import materialise
from tests.support import values

ROW_COUNT = 90_000


def create_skewed_ledger_df(spark, row_count=ROW_COUNT, **overrides):
    """Create ledger rows that differ only in ``seq``, ``txn_id`` and the SQL ``overrides``."""
    defaults = {
        "seq": "id",
        "txn_id": "format_string('t%05d', id)",
        "account_id": "'a'",
        "account_name_parent": "'P'",
        "txn_name": "'TOLL'",
        "txn_date": "DATE'2024-01-01'",
        "txn_amount": "2.50",
        "txn_cat": "''",
        "txn_cat_flag": "false",
    }
    select_exprs = [
        f"{expr} AS {column}" for column, expr in (defaults | overrides).items()
    ]
    return materialise(spark.range(row_count).selectExpr(*select_exprs))


def test_daily_charges_form_one_cluster(spark):
    clusters_df = find_near_duplicate_clusters(
        create_skewed_ledger_df(spark, txn_date="DATE'2023-01-01' + int(id % 500)")
    )
    assert values(clusters_df.filter("is_kept")) == [
        ("t00000", "t00000", ROW_COUNT, True)
    ]
    assert clusters_df.count() == ROW_COUNT


def test_skewed_group_spanning_buckets_yields_each_pair_once(spark):
    pairs_df = find_near_duplicate_pairs(
        create_skewed_ledger_df(
            spark, 900, txn_name="if(id % 3 = 0, 'toll north', 'TOLL')"
        )
    )
    [(row_count, distinct_count)] = values(
        pairs_df, "count(*)", "count(DISTINCT txn_id_a, txn_id_b)"
    )
    assert row_count == distinct_count == 900 * 899 // 2


def test_identical_transfers_match_only_the_earliest_pair(spark):
    ledger_df = create_skewed_ledger_df(
        spark, account_id="string(id % 1000)", txn_amount="if(id % 2 = 0, 2.50, -2.50)"
    )
    account_ref_df = create_skewed_ledger_df(
        spark, 1, owner_name="'home'", balance_type="'CC'"
    )
    pairs_df = find_transfer_pairs(ledger_df, account_ref_df)
    assert values(pairs_df, "out_txn_id", "in_txn_id") == [("t00000", "t00001")]


def test_identical_statement_lines_all_match_the_earliest_ledger_row(spark):
    matches_df = (
        match_lines_to_ledger(
            create_skewed_ledger_df(spark), create_skewed_ledger_df(spark)
        )
        .groupBy("ledger_txn_id")
        .count()
    )
    assert values(matches_df) == [("t00000", ROW_COUNT)]


@pytest.mark.parametrize("fees, group_size", [(2, 1), (3, ROW_COUNT // 3)])
def test_accounts_are_grouped_only_when_shared_fees_reach_threshold(
    spark, fees, group_size
):
    txns_df = create_skewed_ledger_df(
        spark, account_id=f"string(id DIV {fees})", txn_name=f"'FEE ' || id % {fees}"
    )
    groups_df = find_account_groups(
        txns_df, txns_df.select("account_id", "account_name_parent").distinct()
    )
    assert values(groups_df.groupBy("group_size").count()) == [
        (group_size, ROW_COUNT // fees)
    ]


def test_skewed_description_is_predicted_from_first_ten_training_rows(spark):
    training_df = create_skewed_ledger_df(
        spark, txn_cat="if(id < 10, 'Travel', 'Other')"
    )
    index = GramIndex.of(as_examples(training_df), 10)
    predictions_df = (
        with_predictions(create_skewed_ledger_df(spark), index)
        .groupBy("txn_cat")
        .count()
    )
    assert values(predictions_df) == [("Travel", ROW_COUNT)]


def test_skewed_txn_id_is_excluded_from_its_own_neighbours(spark):
    other_ids_predicate = f"id >= {ROW_COUNT - 6}"
    training_df = create_skewed_ledger_df(
        spark,
        txn_id=f"if({other_ids_predicate}, string(id), 'hot')",
        txn_cat=f"if({other_ids_predicate}, 'Travel', 'Other')",
    )
    suspects_df = (
        find_suspect_labels(training_df)
        .groupBy("txn_cat", "suggested_cat", "votes")
        .count()
    )
    assert values(suspects_df) == [
        ("Other", "Travel", 6, ROW_COUNT - 6),
        ("Travel", "Other", 10, 6),
    ]
