"""Tests against hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import date
from pathlib import Path

import pytest

from hearthbook import jobs
from hearthbook.plans.categories.model import fit
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import BALANCE_OBSERVATIONS, TRAINING_LABELS
from tests.support import make_drop_file_rows, item, make_feed_response, values

LINKED = [{"source_name": "P", "is_linked": True}]
ACCOUNT = {"account_id": "a1", "account_name": "Main", "account_name_parent": "P"}


def txn(
    txn_id, day="2024-01-02", amount="1.00", name="SHOP", label="", confirmed=False
):
    label_fields = {"txn_name": name, "txn_cat": label, "txn_cat_flag": confirmed}
    return {
        **ACCOUNT,
        "txn_id": txn_id,
        "txn_date": day,
        "txn_amount": amount,
        **label_fields,
    }


def test_payload_must_be_single_json_object_and_allows_duplicate_keys(spark, data):
    # The malformed payloads are synthetic.
    payloads = {
        '{"payment_channel":"x"},"z":1': (False, None, None),
        '{"payment_channel":"x"}}] junk': (False, None, None),
        '{"payment_channel":"x"}] junk': (False, None, None),
        '{"payment_channel":"x"},"z"]': (False, None, None),
        '{"a":1,"a":2,"payment_channel":"x","check_number":12}': (True, "x", 12),
        '{"check_number":"0123"}': (True, None, None),
    }
    result_df = jobs.payload_fields(
        spark, data(raw_txns=[{"raw_data": text} for text in payloads])
    )
    rows = values(result_df, "seq", "has_payload", "payment_channel", "check_number")
    assert [row[1:] for row in rows] == list(payloads.values())


@pytest.mark.parametrize("job", [jobs.ingest_feed_txns, jobs.stream_ingest_txns])
def test_ingest_accepts_duplicate_json_keys_but_rejects_trailing_text(spark, data, job):
    template = (
        '{"n":1,"n":2,"transactions":[{"transaction_id":"%s","date":"2024-01-02"}]}'
    )
    bodies = [template % "good", template % "bad" + ',"z":1']
    pages = [
        make_feed_response(n, "transactions", body) for n, body in enumerate(bodies)
    ]
    inserted_df = job(spark, data(feed_sources=LINKED, feed_responses=pages))
    assert values(inserted_df, "txn_id") == [("good",)]


def test_ingest_filters_to_requested_date_range(spark, data):
    items = [item(f"t{day}", 1, date=f"2024-01-0{day}") for day in (1, 2, 3, 4)]
    data_dir = data(
        feed_sources=LINKED,
        feed_responses=[make_feed_response(1, "transactions", items)],
    )
    inserted_df = jobs.ingest_feed_txns(
        spark, data_dir, start=date(2024, 1, 2), end=date(2024, 1, 3)
    )
    assert values(inserted_df, "txn_id") == [("t2",), ("t3",)]


def test_rejected_records_use_only_latest_history_file_version(spark, data):
    [original] = make_drop_file_rows(
        {"history/a.csv": "txn_desc,txn_cat\nragged\nragged\n"}
    )
    latest = original | {
        "file_id": 2,
        "file_text": "txn_desc,txn_cat\nCAFE,Dining\nragged\n",
    }
    rejected_df = jobs.rejected_records(spark, data(drop_files=[original, latest]))
    assert values(rejected_df) == [(2, "history/a.csv", "field_count", 1, 1)]


@pytest.mark.parametrize("closing, unexplained", [("70", 0), ("64", -6)])
def test_anchor_balances_reconcile_unless_txns_are_missing(
    spark, data, closing, unexplained
):
    snapshots = [("2024-01-02", "100"), ("2024-01-04", closing)]
    data_dir = data(
        account_info=[ACCOUNT],
        raw_balances=[
            {**ACCOUNT, "bal_date": day, "bal_current": bal} for day, bal in snapshots
        ],
        ledger_txns=[txn("1", "2024-01-01", "5"), txn("2", "2024-01-03", "30")],
    )
    date_range = (date(2024, 1, 1), date(2024, 1, 5))
    history_df = jobs.balance_history_from_earliest(spark, data_dir, None, *date_range)
    rows = values(history_df, "bal_date", "int(bal_processed)", "int(unexplained)")
    assert [row[1:] for row in rows] == [
        (bal, unexplained) for bal in (105, 100, 100, 70, 70)
    ]


def test_out_of_range_balances_are_stored_for_later_runs(spark, data, work_dir):
    files = {"balances/P/balance.csv": "date,balance\n2020-01-01,1\n2024-07-01,2\n"}
    dirs = data(account_ref=[ACCOUNT], drop_files=make_drop_file_rows(files)), work_dir
    assert jobs.filled_balances(spark, *dirs).isEmpty()
    stored_df = Warehouse(spark, *dirs).read(BALANCE_OBSERVATIONS)
    assert values(stored_df, "bal_date") == [("2020-01-01",), ("2024-07-01",)]


def test_model_keeps_all_labels_per_feature(spark, data):
    data_dir = data(
        training_labels=[txn(str(n), label=f"label {n}") for n in range(12)]
    )
    model_df = fit(Warehouse(spark, data_dir).read(TRAINING_LABELS))
    assert model_df.filter("lower(feature) = 'shop'").count() == 12


def test_frequent_descriptions_support_low_share_threshold(spark, data):
    data_dir = data(ledger_txns=[txn("1"), txn("2"), txn("3", name="CAFE")])
    result_df = jobs.approx_frequent_descriptions(spark, data_dir, share=0.0001)
    assert values(result_df) == [("CAFE", 1), ("SHOP", 2)]


def test_adopt_cleaned_tables_reports_outcome_for_every_row(spark, data, work_dir):
    rows_by_outcome = {
        "blocked_id": txn("1"),
        "repeated_id": txn("2"),
        "kept": txn("2", label="Home", confirmed=True),
        "ambiguous": txn("3", amount=None),
        "blocked_name": txn("4", name="TOLL"),
    }
    entries = [("txn_id", "1"), ("txn_name", "TOLL")]
    blocklist = [{"entry_kind": kind, "entry_value": value} for kind, value in entries]
    dirs = data(ledger_txns=rows_by_outcome.values(), blocklist=blocklist), work_dir
    outcomes_df = jobs.adopt_cleaned_tables(spark, *dirs)
    assert values(outcomes_df, "seq", "outcome") == list(
        enumerate(rows_by_outcome, start=1)
    )
    assert values(jobs.adopt_cleaned_tables(spark, *dirs), "seq", "outcome") == [
        (3, "kept")
    ]


def test_journal_export_sorts_by_date_and_escapes_special_characters(
    spark, data, work_dir
):
    ledger = [
        txn("2", "2024-01-03", "-9", 'PAY "A"\nB', "Income"),
        txn("1"),
        txn("3", day=None),
    ]
    data_dir = data(
        ledger_txns=ledger,
        account_info=[{**ACCOUNT, "account_type": "credit"}],
        account_ref=[{**ACCOUNT, "owner_name": "home"}],
    )
    jobs.export_journal(spark, data_dir, work_dir)
    warehouse = Warehouse(spark, data_dir, work_dir)
    files = sorted(Path(*warehouse.folders("journals"), "owner=home").glob("*.txt"))
    assert "".join(path.read_text() for path in files).splitlines() == [
        '2024-01-02 * "SHOP"',
        '  ; txn_id: "1"',
        "  Liabilities:a1  -1.00",
        "  Expenses:No-Category  1.00",
        "",
        r'2024-01-03 * "PAY \"A\"\nB"',
        '  ; txn_id: "2"',
        "  Liabilities:a1  9.00",
        "  Income:Income  -9.00",
        "",
    ]
    rejected_df = warehouse.read_output("quarantine/journal_rows")
    assert values(rejected_df, "txn_id", "reason") == [("3", "missing_date")]


def test_snapshots_capture_ledger_before_each_stage(spark, data):
    data_dir = data(
        account_info=[ACCOUNT],
        ledger_txns=[txn("1")],
        raw_txns=[txn("1"), txn("2", amount="4")],
        sheet_edits=[txn("2", amount="6", label="Home", confirmed=True)],
    )
    assert values(jobs.ledger_snapshots(spark, data_dir)) == [
        ("before_build", "P", 1, 1, 0, "1.00"),
        ("before_edits", "P", 2, 2, 0, "5.00"),
        ("before_predict", "P", 2, 1, 1, "7.00"),
    ]
