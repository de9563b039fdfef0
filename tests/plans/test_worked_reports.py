"""Edge-case tests for reports and audits, using small inputs and hand-computed results."""

import json
from datetime import date, timedelta

from hearthbook import jobs
from tests.support import item, make_review_rows, make_feed_response, values

ACCOUNTS = [
    {"account_id": "card", "account_name_parent": "P", "account_type": "credit"},
    {"account_id": "cash", "account_name_parent": "P", "account_type": "depository"},
]


def day(day_no):
    """Return the ISO date string for the given 1-based day of 2024."""
    return str(date(2023, 12, 31) + timedelta(day_no))


def txn(txn_id, day_no, amount, account="cash", **fields):
    defaults = {
        "account_id": account,
        "account_name_parent": "P",
        "txn_name": "SHOP",
        "txn_cat": "a",
    }
    return {
        "txn_id": txn_id,
        "txn_date": day_no and day(day_no),
        "txn_amount": amount,
        **defaults,
        **fields,
    }


def snapshots(account, balances_by_day, **fields):
    return [
        {
            "account_id": account,
            "bal_date": day(day_no),
            "bal_current": balance,
            **fields,
        }
        for day_no, balance in balances_by_day.items()
    ]


def make_response_page(fetch_id, items, page_no=0, announced=None):
    """Build a page fetched on day ``fetch_id``. A string ``items`` is used as the raw body."""
    payload = json.dumps({"transactions": items, "total_transactions": announced})
    body = items if isinstance(items, str) else payload
    return make_feed_response(
        fetch_id, "transactions", body, page_no, fetched_at=f"{day(fetch_id)}T23:30:00"
    )


def test_spending_increases_credit_balance_and_decreases_other_balances(spark, data):
    balances = [
        *snapshots("cash", {1: "100", 2: None, 3: "85"}),
        *snapshots("card", {1: "20", 3: "27"}),
        *snapshots("unknown", {1: "1", 3: "2"}),
    ]
    txns = [
        txn("early", 1, "50"),
        txn("t", 3, "10"),
        txn("t", 3, "99"),
        txn("c", 2, "7", "card"),
    ]
    data_dir = data(raw_balances=balances, account_info=ACCOUNTS, raw_txns=txns)
    assert values(jobs.balance_reconciliation(spark, data_dir)) == [
        ("card", day(3), day(1), 1, "7.00", "7.00", "0.00"),
        ("cash", day(3), day(1), 1, "-15.00", "-10.00", "-5.00"),
    ]


def test_overdraft_ends_on_zero_balance_but_not_on_null(spark, data):
    balances = [
        *snapshots("cash", {1: "-5", 2: None, 9: "-8", 10: "0", 11: "-1"}),
        *snapshots("card", {1: "-5"}),
    ]
    result_df = jobs.overdraft_spells(
        spark, data(raw_balances=balances, account_info=ACCOUNTS)
    )
    assert values(result_df) == [
        ("cash", day(1), day(9), 2, "-8.00", day(10)),
        ("cash", day(11), day(11), 1, "-1.00", None),
    ]


def test_closing_utilisation_uses_latest_snapshot_with_limit(spark, data):
    balances = [
        *snapshots("card", {1: "150", 2: "25", 3: None}, bal_limit="100"),
        *snapshots("card", {4: "70"}, bal_limit="0"),
        *snapshots("cash", {1: "10"}, bal_limit="100"),
    ]
    result_df = jobs.credit_utilisation(
        spark, data(raw_balances=balances, account_info=ACCOUNTS)
    )
    assert values(result_df) == [("card", day(1), 2, 1.5, 0.25, "25.00")]


def test_asof_join_uses_latest_balance_before_txn_date(spark, data):
    txns = [
        txn("c", 5, "4"),
        txn("a", 2, "1"),
        txn("d", 5, None),
        txn("undated", None, "9"),
    ]
    balances = snapshots("cash", {2: "50", 4: None, 5: "45"})
    result_df = jobs.txn_balance_asof(
        spark, data(ledger_txns=txns, raw_balances=balances)
    )
    assert values(result_df, "txn_id", "bal_date", "bal_current", "running_total") == [
        ("a", None, None, "1.00"),
        ("c", day(2), "50.00", "5.00"),
        ("d", day(2), "50.00", "5.00"),
    ]


def test_missing_balance_on_anchor_date_is_reported_as_gap(spark, data):
    balances = [
        *snapshots("cash", {1: "5", 3: "6"}),
        *snapshots("card", {1: "7", 3: None}),
    ]
    result_df = jobs.anchor_gaps(
        spark, data(raw_balances=balances, account_info=ACCOUNTS)
    )
    assert values(result_df) == [("card", "P", day(3), day(1), "7.00")]


def test_daily_net_subtracts_same_day_refunds(spark, data):
    txns = [
        txn("a", 1, "10"),
        txn("b", 1, "-4"),
        txn("c", 3, "2"),
        txn("undated", None, "9"),
    ]
    result_df = jobs.daily_net(spark, data(ledger_txns=txns))
    assert values(result_df) == [("P", day(1), "6.00"), ("P", day(3), "2.00")]


def test_reverted_change_produces_three_versions(spark, data):
    pages = [
        make_response_page(1, [item("t", 5), item("held", 1, pending=True)]),
        make_response_page(2, [item("t", 9), item("t", 5)]),
        make_response_page(3, [item("t", 6)]),
        make_response_page(4, [item("t", 5)]),
    ]
    result_df = jobs.txn_versions(spark, data(feed_responses=pages))
    assert values(
        result_df, "version_no", "txn_amount", "create_dt", "archive_dt", "is_current"
    ) == [
        (1, "5.00", day(1), day(3), False),
        (2, "6.00", day(3), day(4), False),
        (3, "5.00", day(4), None, True),
    ]


def test_pending_settlement_handles_new_id_same_id_and_unsettled(spark, data):
    pending_items = [item(name, 20, pending=True) for name in ("meal", "fuel", "hotel")]
    pages = [
        make_response_page(1, pending_items),
        make_response_page(
            3,
            [
                item("tip", 23.5, pending_transaction_id="meal"),
                item("hotel", 9, pending=True),
            ],
        ),
        make_response_page(
            6, [item("fuel", 18), item("again", 1, pending_transaction_id="meal")]
        ),
    ]
    assert values(jobs.pending_settlement(spark, data(feed_responses=pages))) == [
        ("fuel", "20.00", day(1), "fuel", "18.00", "-2.00", 5),
        ("hotel", "20.00", day(1), None, None, None, None),
        ("meal", "20.00", day(1), "tip", "23.50", "3.50", 2),
    ]


def test_fetch_completeness_does_not_double_count_overlapping_pages(spark, data):
    pages = [
        *[make_response_page(1, [item("a", 1), item("b", 1)], announced=2)] * 2,
        make_response_page(2, [item("a", 1)], announced=2),
        make_response_page(2, [item("a", 1)], page_no=1, announced=2),
        make_response_page(3, [item("a", 1)], announced=1),
        # The malformed response body is synthetic.
        make_response_page(3, '{"transactions": [', page_no=1),
    ]
    assert values(jobs.fetch_completeness(spark, data(feed_responses=pages))) == [
        (1, 1, 0, 2, 2, 2, True),
        (2, 2, 0, 2, 2, 1, False),
        (3, 2, 1, 1, 1, 1, False),
    ]


def test_only_complete_fetch_archives_txns_missing_from_its_window(spark, data):
    common_fields = {"account": "a1", "is_current": True}
    txns = [
        txn("listed", 2, "1", create_dt=day(3), **common_fields),
        txn("withdrawn", 2, "1", create_dt=day(3), **common_fields),
        txn("just stored", 2, "1", create_dt=day(5), **common_fields),
        txn("outside the window", 40, "1", create_dt=day(3), **common_fields),
    ]
    pages = [
        make_response_page(5, [item("listed", 1)], announced=1),
        make_response_page(6, [item("other", 1)], announced=2),
    ]
    result_df = jobs.archive_removed_txns(
        spark, data(raw_txns=txns, feed_responses=pages)
    )
    assert values(result_df, "txn_id", "fetch_id", "archive_dt") == [
        ("withdrawn", 5, day(5))
    ]


def test_arrival_is_late_when_delay_exceeds_30_days(spark, data):
    txns = [
        txn(str(delay), 2, "1", create_dt=day(2 + delay)) for delay in (-1, 4, 30, 31)
    ]
    result_df = jobs.late_arrivals(spark, data(raw_txns=txns, account_info=ACCOUNTS))
    assert values(result_df) == [("P", 4, 1, 4, 31, 31)]


def test_edit_history_compares_cells_with_last_pull_containing_key(spark, data):
    header = ["Key", "Date", "Amount", "Category", "Complete", "Note", "Other note"]
    rows = [
        *make_review_rows(1, [header, ["t", "1/2/2024", "5", "", "FALSE", "", ""]]),
        *make_review_rows(2, [header, ["u", "1/2/2024", "5", "", "FALSE", "", ""]]),
        *make_review_rows(
            3, [header, ["t", "1/2/2024", "5.0", None, "FALSE", "seen", ""]]
        ),
    ]
    result_df = jobs.edit_history(spark, data(review_rows=rows))
    assert values(result_df.drop("pulled_at")) == [
        ("t", 3, "Amount", "5", "5.0"),
        ("t", 3, "Category", "", None),
    ]


def test_charge_is_recurring_when_three_of_four_intervals_are_regular(spark, data):
    charges = {
        "one gap off": (1, 1, 31, 64, 94, 160),
        "two gaps off": (1, 31, 65, 95, 160),
        "too few": (1, 31, 61),
        "too often": (1, 7, 13, 19),
    }
    txns = [
        txn("t", day_no, "9", txn_name=name)
        for name, days in charges.items()
        for day_no in days
    ]
    assert values(jobs.recurring_charges(spark, data(ledger_txns=txns))) == [
        ("cash", "one gap off", "9.00", 30, 5, day(1), day(160), day(190))
    ]


def test_transfer_pairs_require_mutual_best_match(spark, data):
    txns = [
        txn("further", 1, "50"),
        txn("nearer", 4, "50"),
        txn("arrives", 3, "-50", "card"),
        txn("refund", 1, "-50"),
        txn("too late", 8, "-50", "card"),
    ]
    owners = [{"account_name_parent": "P", "owner_name": "O"}]
    result_df = jobs.transfer_pairs(spark, data(ledger_txns=txns, account_ref=owners))
    assert values(result_df) == [("nearer", "arrives", "O", "50.00", -1)]


def test_rolling_spend_moves_to_prior_window_after_30_days(spark, data):
    amounts = {1: "1", 2: "-16", 30: "2", 31: "4", 61: "8"}
    txns = [txn("t", day_no, amount) for day_no, amount in amounts.items()]
    result_df = jobs.rolling_spend(spark, data(ledger_txns=txns))
    assert values(result_df, "txn_date", "spend_30d", "prior_30d") == [
        (day(1), "1.00", "0.00"),
        (day(30), "3.00", "0.00"),
        (day(31), "6.00", "1.00"),
        (day(61), "8.00", "6.00"),
    ]


def test_month_over_month_change_requires_consecutive_months(spark, data):
    txns = [
        txn("t", 1, "10"),
        txn("t", 31, "-3"),
        txn("t", 32, None),
        txn("t", 100, "5"),
    ]
    assert values(jobs.category_spend(spark, data(ledger_txns=txns))) == [
        ("a", "2024-01-01", "10.00", "3.00", "7.00", None),
        ("a", "2024-02-01", "0.00", "0.00", "0.00", "-7.00"),
        ("a", "2024-04-01", "5.00", "0.00", "5.00", None),
    ]


def test_amount_is_outlier_beyond_ten_median_absolute_deviations(spark, data):
    amounts = ["9", "9", "9", "10", "10", "11", "11", "11", "20", "20.01"]
    result_df = jobs.unusual_amounts(
        spark, data(ledger_txns=[txn("t", 1, amount) for amount in amounts])
    )
    assert values(result_df) == [(10, "t", "P", "a", "20.01", "10.00", "1.00")]


def test_empty_label_counts_as_conflict_and_wins_tiebreak(spark, data):
    labels = [("SHOP", "a"), ("SHOP", ""), ("CAFE", "a"), ("CAFE", None), ("cafe", "b")]
    rows = [{"txn_name": name, "txn_cat": label} for name, label in labels]
    result_df = jobs.training_label_conflicts(spark, data(training_labels=rows))
    assert values(result_df) == [("SHOP", 2, ["", "a"], "", 1)]


def test_successful_fetch_clears_login_required_flag(spark, data):
    # The error response bodies are synthetic.
    pages = [
        make_response_page(1, '{"error_code": "ITEM_LOGIN_REQUIRED"}'),
        make_response_page(2, []),
        *[make_response_page(3, "busy")] * 2,
    ]
    result_df = jobs.stream_source_health(spark, data(feed_responses=pages))
    assert values(result_df.drop("last_good_at")) == [("P", 3, 2, 1, False)]
