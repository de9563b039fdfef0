"""Tests for totals, counts and scores, using small inputs and hand-computed results."""

from datetime import date

import pytest

from hearthbook import jobs
from tests.plans.test_ledger import txn
from tests.support import make_drop_file_rows, make_feed_response, values


@pytest.fixture
def household(data):
    defaults = {"account_sheet": "tab", "account_txns_include": True}
    owners = [("P", "home"), ("P", "listed later"), ("Q", "home")]
    return data(
        account_ref=[
            {**defaults, "account_name_parent": p, "owner_name": o} for p, o in owners
        ],
        ledger_txns=[
            txn("a", label="Food", confirmed=True, txn_amount="10"),
            txn("a", label="Food", txn_amount="5", account_name_parent="Q"),
            txn("refund", label="Food", txn_amount="-3", txn_date="2024-01-31"),
            txn("open", txn_amount="8", txn_date="2024-02-01"),
            txn("moved", label="Transfer", txn_amount="40"),
            txn("undated", label="Food", txn_amount=None, txn_date=None),
            txn("unlisted", label="Food", txn_amount="99", account_name_parent=None),
        ],
        sheet_edits=[{"txn_id": "moved", "txn_cat_flag": True}],
        drop_files=make_drop_file_rows(
            {"income/home/a.csv": "txn_id,txn_date,txn_amount\npay,2024-01-15,48"}
        ),
    )


def test_spend_subtotals_are_consistent_across_rollup_levels(spark, household):
    assert values(jobs.spend_subtotals(spark, household)) == [
        ("all", "*", "*", "*", 4, "63.00"),
        ("category", "home", "P", "", 1, "8.00"),
        ("category", "home", "P", "Food", 1, "10.00"),
        ("category", "home", "P", "Transfer", 1, "40.00"),
        ("category", "home", "Q", "Food", 1, "5.00"),
        ("owner", "home", "*", "*", 4, "63.00"),
        ("parent", "home", "P", "*", 3, "58.00"),
        ("parent", "home", "Q", "*", 1, "5.00"),
    ]


def test_cash_flow_spend_subtracts_refunds_and_excludes_transfers(spark, household):
    assert values(jobs.monthly_cash_flow(spark, household)) == [
        ("home", "2024-01-01", "48.00", "12.00", "36.00", "36.00", 0.75),
        ("home", "2024-02-01", "0.00", "8.00", "-8.00", "28.00", None),
    ]


def test_category_frequency_counts_rows_days_and_non_null_parents(spark, household):
    assert values(jobs.category_frequency(spark, household)) == [
        ("", "2024-02-01", 1, 1, 1),
        ("Food", "2024-01-01", 4, 2, 2),
        ("Transfer", "2024-01-01", 1, 1, 1),
    ]


def test_review_backlog_applies_stored_edits(spark, household):
    backlog_df = jobs.review_backlog(spark, household)
    assert values(backlog_df) == [("tab", 2, 1, 3, "16.00", "2024-01-09")]


def test_last_purchase_breaks_date_ties_by_insertion_order(spark, data):
    rows = [txn("a"), txn("b", txn_amount="2"), txn("a", txn_date="2024-03-01")]
    rows.append(txn("refund", txn_amount="-2", txn_date="2024-02-01"))
    data_dir = data(raw_txns=[{**row, "merchant_name": "Cafe"} for row in rows])
    result_df = jobs.last_purchase(spark, data_dir)
    assert values(result_df) == [("a1", "Cafe", "2024-01-09", "b", "2.00", 2)]


def test_recovery_requires_later_fetch_without_errors(spark, data):
    responses = [
        *[make_feed_response(1, "accounts", '{"error_code": "ITEM_LOGIN_REQUIRED"}')]
        * 2,
        make_feed_response(2, "accounts", []),
        make_feed_response(3, "accounts", '{"error_code": "NO_ACCOUNTS"}'),
        make_feed_response(4, "accounts", []),
        make_feed_response(4, "transactions", '{"transactions": ['),
        make_feed_response(0, "accounts", '{"error_code": "BUSY"}', source_name="Q"),
    ]
    errors_df = jobs.classify_feed_errors(spark, data(feed_responses=responses))
    assert values(errors_df, "fetch_id", "error_class", "recovered") == [
        (0, "unknown", False),
        (1, "login_needed", True),
        (3, "no_accounts", False),
        (4, "unreadable", False),
    ]


def test_tuning_selects_smallest_k_with_best_accuracy(spark, data):
    labels_by_name = {"CAFE 1": "Coffee", "CAFE 22": "Dining", "CAFE 333": "Dining"}
    data_dir = data(
        training_labels=[
            txn(name, name, label) for name, label in labels_by_name.items()
        ],
        ledger_txns=[
            txn("new", "CAFE 1", "Dining", True),
            txn("CAFE 1", "CAFE 1", "Coffee", True),
        ],
    )
    assert values(jobs.tune_neighbour_count(spark, data_dir, largest_k=4)) == [
        (1, 1, 0, 0.0, False),
        (2, 1, 0, 0.0, False),
        (3, 1, 1, 1.0, True),
        (4, 1, 1, 1.0, False),
    ]


def test_later_run_restates_balance_without_overwriting_frozen_value(spark, data):
    data_dir = data(
        account_info=[{"account_id": "a1", "account_name_parent": "P"}],
        raw_balances=[
            {"account_id": "a1", "bal_date": "2024-01-10", "bal_current": "100"}
        ],
        ledger_txns=[txn("a"), txn("b", txn_amount="20", txn_date="2024-01-10")],
    )
    merged_df = jobs.balance_history_merge(
        spark, data_dir, runs=[date(2024, 1, 9), date(2024, 1, 10)]
    )
    assert values(
        merged_df.filter("bal_date >= '2024-01-09'").drop("account_name_parent")
    ) == [
        ("2024-01-09", "1.00", "2024-01-09", "121.00"),
        ("2024-01-10", "120.00", "2024-01-10", "120.00"),
    ]
