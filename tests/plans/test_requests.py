"""Test weekly runs, named file loads, year-end rollover and income against hand-computed results."""

from datetime import date
from functools import partial

from hearthbook import cli, jobs
from hearthbook.plans.cleanup.new_year import get_archive_table
from hearthbook.sources.review_grid import REVIEW_HEADINGS
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import (
    BALANCE_HISTORY,
    INCOME,
    LEDGER,
    SHEET_EDITS,
    STORED_TABLES,
)
from tests.plans.test_ledger import txn
from tests.stops import run_with_injected_failures
from tests.support import (
    collect_row_multiset,
    make_drop_file_rows,
    item,
    make_review_rows,
    read_tabs,
    make_feed_response,
    values,
)


def test_three_weekly_runs_recover_from_failure(spark, data, work_dir):
    def make_fetch(day, *items):
        fetch_metadata = {
            "window_start": "2023-01-01",
            "fetched_at": f"2024-01-{day:02}T23:59:00",
        }
        return make_feed_response(day, "transactions", list(items), **fetch_metadata)

    def make_review_pull(day, label):
        rows = [
            ["", "", "", "", label, "True", "edge"],
            ["", "", "", "", "Gas", "False", "old"],
        ]
        pull_metadata = {"pulled_at": f"2024-01-{day}T10:00:00"}
        return [
            row | pull_metadata
            for row in make_review_rows(day, [list(REVIEW_HEADINGS), *rows])
        ]

    data_dir = data(
        feed_sources=[{"source_name": "P", "is_linked": True}],
        account_info=[{"account_id": "a1", "account_name_parent": "P"}],
        ledger_txns=[txn("old", label="Misc")],
        feed_responses=[
            make_fetch(
                7,
                item("edge", 1, date="2023-12-08"),
                item("stale", 2, date="2023-12-07"),
            ),
            make_fetch(8, item("second", 3), item("future", 4, date="2024-01-15")),
            make_fetch(22, item("too late", 5)),
        ],
        review_rows=make_review_pull(13, "Dining") + make_review_pull(20, "Coffee"),
        drop_files=make_drop_file_rows(
            {"manual/txns/a.csv": "txn_id,account_id\nby hand,a1\n"}
        ),
    )
    run_dates = [date(2024, 1, day) for day in (7, 14, 21)]
    run_refresh = partial(jobs.scheduled_refresh, spark, data_dir, work_dir)
    assert values(run_refresh(run_dates[:2]), "txn_id") == [
        ("edge",),
        ("old",),
        ("second",),
    ]
    ledger_df, failure_count = run_with_injected_failures(
        lambda: run_refresh(run_dates, manual_files_on=run_dates[2:]), "raw_txns"
    )
    assert failure_count and values(ledger_df, "txn_id", "txn_cat", "added_on") == [
        ("by hand", "", "2024-01-21"),
        ("edge", "Coffee", "2024-01-07"),
        ("old", "Gas", None),
        ("second", "Dining", "2024-01-14"),
    ]
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert [
        warehouse.read(LEDGER, f"{day}_before_refresh").count() for day in run_dates
    ] == [1, 2, 3]
    assert [
        warehouse.read_output(f"sync_reports/{day}").first().new_txns
        for day in run_dates
    ] == [1, 1, 0]
    change_log = values(warehouse.read_changes(SHEET_EDITS), "revision", "txn_id")
    assert change_log == [(1, "edge"), (1, "old"), (2, "edge")]
    balance_counts_df = warehouse.read(BALANCE_HISTORY).groupBy("stored_on").count()
    assert values(balance_counts_df) == [
        ("2024-01-07", 31),
        ("2024-01-14", 7),
        ("2024-01-21", 7),
    ]


def test_cli_skips_manual_files_by_default():
    options = cli.build_parser().parse_args("scheduled_refresh --data-dir in".split())
    assert len(options.days) == 1 and options.manual_files_on == ()


def test_loads_only_latest_version_of_each_named_file(spark, data, work_dir):
    files = make_drop_file_rows(
        {
            "first version": "txn_id,account_id\nstale,a1\n",
            "txns.csv": "txn_id,account_id,txn_amount\nm1,a2,1\nwaiting,a2,2\nbad,a2,$3\n",
            "accounts.csv": "account_id\na2\n",
            "manual/txns/other.csv": "txn_id,account_id\nunasked,a1\n",
        }
    )
    files[0]["file_path"] = "txns.csv"
    data_dir = data(
        drop_files=files,
        account_info=[{"account_id": "a1"}],
        raw_txns=[txn("ready"), txn("waiting", account_id="a2")],
    )
    run_load = partial(jobs.load_files, spark, data_dir, work_dir)
    inserted_df, failure_count = run_with_injected_failures(
        lambda: run_load("accounts.csv", "txns.csv")
    )
    assert failure_count >= 3 and values(
        inserted_df, "txn_id", "txn_amount", "entered_by"
    ) == [
        ("m1", "1.00", "txn_file"),
        ("ready", "1.00", "stored"),
        ("waiting", "1.00", "account_file"),
    ]
    assert run_load(txn_file="TXNS.csv").isEmpty()
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert values(warehouse.read_output("quarantine/named_files")) == [
        ("TXNS.csv", "no_such_file")
    ]
    rejected_df = warehouse.read_output("quarantine/manual_txns")
    assert values(rejected_df, "file_path", "reason") == [
        ("txns.csv", "bad_txn_amount")
    ]


def test_year_end_rollover_archives_ids_by_ledger_date_and_is_idempotent(
    spark, data, work_dir
):
    prior_year = {"txn_date": "2023-12-31"}
    data_dir = data(
        ledger_txns=[
            txn("moved", confirmed=True, **prior_year),
            txn("moved"),
            txn("kept", confirmed=True),
        ]
        + [txn("undated", txn_date=None)],
        raw_txns=[
            txn("moved"),
            txn("kept", **prior_year),
            txn("undated", **prior_year),
            txn("raw", **prior_year),
        ],
        sheet_edits=[txn("raw")],
        raw_balances=[
            {"account_id": "a1", "bal_date": d} for d in ("2023-12-31", "2024-01-01")
        ],
        training_labels=[txn("kept"), txn("budget")],
    )
    counts_df, failure_count = run_with_injected_failures(
        lambda: jobs.start_new_year(spark, data_dir, work_dir)
    )
    assert failure_count >= 3 and values(counts_df) == [
        ("ledger_txns", "kept", 0, 1),
        ("ledger_txns", "moved", 2, 0),
        ("ledger_txns", "undated", 0, 1),
        ("raw_balances", "a1", 1, 1),
        ("raw_txns", "kept", 0, 1),
        ("raw_txns", "moved", 1, 0),
        ("raw_txns", "raw", 1, 0),
        ("raw_txns", "undated", 0, 1),
        ("sheet_edits", "raw", 1, 0),
        ("training_labels", "budget", 1, 0),
        ("training_labels", "kept", 1, 1),
    ]
    warehouse = Warehouse(spark, data_dir, work_dir)
    archived_df = warehouse.read(get_archive_table(LEDGER, date(2024, 1, 1)))
    assert collect_row_multiset(
        archived_df.union(warehouse.read(LEDGER))
    ) == collect_row_multiset(Warehouse(spark, data_dir).read(LEDGER))
    folders_before = [warehouse.folders(table.name) for table in STORED_TABLES]
    assert collect_row_multiset(
        jobs.start_new_year(spark, data_dir, work_dir)
    ) == collect_row_multiset(counts_df)
    assert [warehouse.folders(table.name) for table in STORED_TABLES] == folders_before


def test_ledger_income_is_deduplicated_against_income_files(spark, data, work_dir):
    def make_income_txn(txn_id, amount, label="Income", **overrides):
        return txn(txn_id, label=label, txn_amount=amount, **overrides)

    income_csv = "txn_id,txn_date,txn_amount\nf1,2024-01-09,100\nboth,2024-01-02,5\n"
    data_dir = data(
        account_ref=[{"account_name_parent": "P", "owner_name": "home"}],
        drop_files=make_drop_file_rows({"income/home/a.csv": income_csv}),
        ledger_txns=[
            make_income_txn("twin", "-100"),
            make_income_txn("both", "-7"),
            make_income_txn("x", "-30"),
            make_income_txn("y", "-30"),
        ]
        + [
            make_income_txn("repaid", "2", "Misc"),
            make_income_txn("unlisted", "-9", account_name_parent="Q"),
        ],
        sheet_edits=[
            {"txn_id": "repaid", "txn_cat": "Income", "txn_date": "2024-02-01"}
        ],
    )
    run_extract = partial(
        jobs.extract_income, spark, data_dir, work_dir, date(2024, 3, 1)
    )
    income_df, _ = run_with_injected_failures(run_extract, only=INCOME.name)
    assert values(income_df, "row_no", "txn_id", "txn_amount", "origin") == [
        (1, "repaid", "-2.00", "ledger"),
        (2, "y", "30.00", "ledger"),
        (3, "x", "30.00", "ledger"),
        (4, "f1", "100.00", "file"),
        (5, "both", "5.00", "file"),
    ]
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert warehouse.read(
        INCOME, "2024-03-01_extract"
    ).count() == 2 and not warehouse.has_written(LEDGER)
    report = read_tabs(warehouse, "income_by_date")["home"]
    assert report[:2] == [["Date", "Amount", "Key"], ["2024-02-01", "-2.00", "repaid"]]
