import json

import pytest

from hearthbook import jobs
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, LEDGER, RAW_BALANCES, RAW_TXNS
from tests.support import make_drop_file_rows, item, make_feed_response, values


@pytest.fixture
def feed_dir(data):
    first_page = [
        item("t1", 11),
        item("t2", 5, pending=True),
        item("t3", 7),
        item(None, 1),
    ]
    return data(
        feed_sources=[
            {"source_name": name, "is_linked": True} for name in ("P", "Q", "idle")
        ],
        raw_txns=[{"txn_id": "t1", "txn_amount": "10.00", "is_current": True}],
        feed_responses=[
            make_feed_response(
                1, "accounts", [{"account_id": "a1", "balances": {"current": 50}}]
            ),
            make_feed_response(1, "transactions", first_page),
            make_feed_response(
                1, "transactions", [item("t3", 8, undeclared="kept")], page_no=1
            ),
            make_feed_response(2, "transactions", [item("t4", 1)], source_name="Q"),
            make_feed_response(
                2, "transactions", '{"error_code": "BUSY"}', page_no=1, source_name="Q"
            ),
        ],
    )


def test_sync_stores_reports_and_quarantines_without_duplicates(
    spark, feed_dir, work_dir
):
    assert values(jobs.sync_sources(spark, feed_dir, work_dir, balances=False)) == [
        ("P", 2, 1, 1, 1, 1, None),
        ("Q", 0, 0, 0, 0, 2, "BUSY"),
        ("idle", 0, 0, 0, 0, None, None),
    ]
    warehouse = Warehouse(spark, feed_dir, work_dir)
    assert warehouse.read(RAW_BALANCES).isEmpty()
    assert warehouse.read(RAW_TXNS, "before_feed").count() == 1

    jobs.sync_sources(spark, feed_dir, work_dir)
    [existing, inserted] = values(
        warehouse.read(RAW_TXNS), "txn_id", "txn_amount", "create_dt", "raw_data"
    )
    assert (existing, inserted[:3]) == (
        ("t1", "10.00", None, None),
        ("t3", "8.00", "2024-01-05"),
    )
    assert json.loads(inserted[3]) == item("t3", 8, undeclared="kept")
    assert values(
        warehouse.read(ACCOUNT_INFO), "account_id", "account_name_parent"
    ) == [("a1", "P")]
    assert values(warehouse.read(RAW_BALANCES), "bal_date", "bal_current") == [
        ("2024-01-05", "50.00")
    ]
    rejected_rows = values(
        warehouse.read_output("quarantine/feed_txns"), "fetch_id", "position", "reason"
    )
    assert rejected_rows == [(1, 3, "missing_id"), (2, -1, "BUSY")]


def test_manual_txn_is_added_to_ledger_once_its_account_exists(spark, data, work_dir):
    txns_csv = (
        "txn_amount,account_id,txn_id\n$1,a9,m1\n2.5,a9,m1\n3,a9,m1\n4,a9,\n5,a9\n"
    )
    files = {"manual/txns/a.csv": txns_csv, "manual/accounts/a.csv": "account_id\na9\n"}
    folders = data(drop_files=make_drop_file_rows(files)), work_dir
    assert values(jobs.ingest_manual_txns(spark, *folders), "txn_amount") == [("2.50",)]
    assert jobs.ingest_manual_txns(spark, *folders).isEmpty()
    assert jobs.build_ledger(spark, *folders).isEmpty()

    jobs.ingest_manual_accounts(spark, *folders)
    jobs.build_ledger(spark, *folders)
    assert jobs.build_ledger(spark, *folders).isEmpty()
    warehouse = Warehouse(spark, *folders)
    assert values(warehouse.read(LEDGER), "txn_id", "txn_cat", "txn_cat_flag") == [
        ("m1", "", False)
    ]
    assert values(
        warehouse.read_output("quarantine/manual_txns"), "record_no", "reason", "record"
    ) == [
        (0, "bad_txn_amount", "$1,a9,m1"),
        (3, "missing_txn_id", "4,a9,"),
        (4, "field_count", "5,a9"),
    ]


def test_txns_removed_from_feed_are_soft_deleted_once(spark, data, work_dir):
    defaults = {"account_id": "a1", "txn_date": "2024-01-02", "create_dt": "2024-01-03"}
    page = json.dumps(
        {"total_transactions": 1, "transactions": [item("kept", 1, pending=True)]}
    )
    data_dir = data(
        raw_txns=[
            {**defaults, "txn_id": txn_id, "is_current": True}
            for txn_id in ("kept", "gone")
        ],
        feed_responses=[make_feed_response(1, "transactions", page)],
    )
    assert values(jobs.archive_removed_txns(spark, data_dir, work_dir), "txn_id") == [
        ("gone",)
    ]
    assert jobs.archive_removed_txns(spark, data_dir, work_dir).isEmpty()
    txns_df = Warehouse(spark, data_dir, work_dir).read(RAW_TXNS)
    assert values(txns_df, "txn_id", "archive_dt", "is_current") == [
        ("gone", "2024-01-05", False),
        ("kept", None, True),
    ]
