from datetime import date

import pytest

from hearthbook import jobs
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import BALANCE_HISTORY, BALANCE_OBSERVATIONS
from tests.support import make_drop_file_rows, read_sheet, read_tabs, values

JANUARY = {"start": date(2024, 1, 1), "as_of": date(2024, 1, 5)}


@pytest.fixture
def one_parent(data):
    snapshots = [("a", 3, "100"), ("b", 3, "50"), ("a", 5, "75"), ("b", 5, "50")]
    amounts = [("2023-12-31", "99"), ("2024-01-02", "10"), ("2024-01-02", "5")]
    amounts += [("2024-01-04", "30"), ("2024-01-05", "-5")]
    parent = {"account_name_parent": "P"}
    return data(
        account_info=[{"account_id": account, **parent} for account in "ab"],
        raw_balances=[
            {
                "account_id": account,
                "bal_date": date(2024, 1, day),
                "bal_current": balance,
            }
            for account, day, balance in snapshots
        ],
        ledger_txns=[
            {"txn_date": day, "txn_amount": amount, **parent} for day, amount in amounts
        ],
    )


def collect_daily_balances(df, column):
    return [balance for _, balance in values(df, "bal_date", f"int({column})")]


def test_preserves_stored_balances_unless_on_conflict_is_replace(
    spark, one_parent, work_dir
):
    def run_job(**options):
        rebuilt_df = jobs.balance_history(
            spark, one_parent, work_dir, **JANUARY, **options
        )
        stored_df = Warehouse(spark, one_parent, work_dir).read(BALANCE_HISTORY)
        return collect_daily_balances(
            rebuilt_df, "bal_processed"
        ), collect_daily_balances(stored_df, "bal_processed")

    from_latest = [165, 165, 150, 150, 120]
    from_earliest = [190, 190, 175, 25, -5]
    assert run_job() == (from_latest, from_latest)
    assert run_job(anchor="earliest") == (from_earliest, from_latest)
    assert run_job(anchor="earliest", on_conflict="replace") == (
        from_earliest,
        from_earliest,
    )


def test_opening_balances_extend_past_last_snapshot(spark, one_parent):
    period = {"start": date(2023, 12, 31), "as_of": date(2024, 1, 6)}
    opening_df = jobs.balance_history_two_sided(spark, one_parent, **period)
    assert collect_daily_balances(opening_df, "opening_balance") == [
        264,
        165,
        165,
        150,
        150,
        120,
        125,
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.balance_history,
        jobs.balance_history_two_sided,
        jobs.owner_balance_summaries,
        jobs.filled_balances,
        jobs.refresh_ledger,
        jobs.first_load,
    ],
)
def test_rejects_end_date_before_start_date(spark, one_parent, job):
    with pytest.raises(ValueError, match="before its start"):
        job(spark, one_parent, None, date(2024, 1, 2), date(2024, 1, 1))


def test_reports_forward_filled_balances_and_merges_late_arriving_file(
    spark, data, work_dir
):
    balance_types = {"a": "Checking", "b": "CC", "c": "Savings"}
    accounts = [
        {"account_name_parent": name, "balance_type": balance_type}
        for name, balance_type in balance_types.items()
    ]
    files = {
        "balances/a/balance.csv": "date,balance\n2024-01-01,100\n2024-01-03,80\nsoon,1\n",
        "balances/b/balance.csv": "date,balance\n01/02/2024,30\n",
        "balances/c/balance.csv": "balance,date\n500,2024-01-01\n",
        "balances/c/balance_draft.csv": "balance,date\n7,2024-01-02\n",
    }
    data_dir = data(account_ref=accounts, drop_files=make_drop_file_rows(files))
    jobs.balance_report(spark, data_dir, work_dir, **JANUARY)
    warehouse = Warehouse(spark, data_dir, work_dir)
    days = ["Date", "2024-01-01", "2024-01-02", "2024-01-03"]
    assert read_tabs(warehouse, "balance_summaries") == {
        "liquid": [*map(list, zip(days, ["Balance", "600.00", "570.00", "550.00"]))],
        "spendable": [*map(list, zip(days, ["Balance", "100.00", "70.00", "50.00"]))],
    }
    detail_rows = read_sheet(*warehouse.folders("balance_detail"))
    assert detail_rows[0] == ["Account", "Date", "Balance", "Account Type"]
    assert [row[2] for row in detail_rows if row[0] == "b"] == ["", "-30.00", "-30.00"]
    assert values(warehouse.read_output("quarantine/balance_files"), "reason") == [
        ("bad_bal_date",)
    ]

    late_files = make_drop_file_rows(
        {"balances/a/balance.csv": "date,balance\n2024-01-01,1\n2024-01-02,90\n"}
    )
    next_data_dir = data(account_ref=accounts, drop_files=late_files)
    filled_df = jobs.filled_balances(spark, next_data_dir, work_dir, **JANUARY)
    assert collect_daily_balances(
        filled_df.filter("account_name_parent = 'a'"), "balance"
    ) == [100, 90, 80]
    assert warehouse.read(BALANCE_OBSERVATIONS).count() == 5
