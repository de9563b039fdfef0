from datetime import date

from hearthbook import jobs
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import INCOME, STATEMENT_TXNS
from tests.support import make_drop_file_rows, make_review_rows, read_tabs, values

RUN_DATE = date(2024, 1, 6)


def test_overlapping_statements_are_deduplicated_and_keep_categories(
    spark, data, work_dir
):
    header = "Date,Description,Debit,Credit\n"
    toll = "01/02/2024,TOLL,2.50,\n"
    files = {
        "statements/debit_credit/card/1.csv": f"{header}{toll}{toll}01/03/2024,REFUND,,-4.00\n",
        "statements/debit_credit/card/2.csv": f"{header}{toll}01/02/2024,TOLL,$2.50,\n",
    }
    headings = ["Date", "Amount", "Description", "Account", "Category", "Key", "Format"]
    edited_row = ["", "", "", "", "Travel", "2024-01-02~2.50~TOLL~card_2", "New"]
    data_dir = data(
        drop_files=make_drop_file_rows(files),
        account_ref=[{"account_name_parent": "card", "owner_name": "home"}],
        review_rows=make_review_rows(1, [headings, edited_row]),
    )
    jobs.export_owner_tabs(spark, data_dir, work_dir, RUN_DATE)
    jobs.import_statements(spark, data_dir, work_dir, RUN_DATE)

    warehouse = Warehouse(spark, data_dir, work_dir)
    tab_header, *rows = read_tabs(warehouse, "owner_tabs")["home"]
    assert tab_header == headings
    assert [row[4:] for row in rows] == [
        ["No Category", "2024-01-03~-4.00~REFUND~card_1", "New"],
        ["Travel", "2024-01-02~2.50~TOLL~card_2", "Complete"],
        ["No Category", "2024-01-02~2.50~TOLL~card_1", "New"],
    ]
    assert values(warehouse.read(STATEMENT_TXNS), "txn_cat") == [
        *[("No Category",)] * 2,
        ("Travel",),
    ]
    assert warehouse.backups(STATEMENT_TXNS) == [
        "2024-01-06_categories",
        "2024-01-06_import",
    ]
    rejected_df = warehouse.read_output("quarantine/statements")
    assert values(rejected_df, "file_id", "record_no", "reason") == [
        (2, 1, "bad_amount")
    ]
    assert "status" in warehouse.read_output("staged/bank").columns
    assert "status" not in warehouse.read_output("staged/card_posted").columns


def test_income_keeps_extra_columns_and_ignores_restated_amount(spark, data, work_dir):
    files = {
        "income/home/1.csv": "txn_id,txn_date,txn_amount,payer,tax\ni1,2024-01-01,100,Works,7\n",
        "income/home/2.csv": "txn_amount,txn_id,txn_date\n999,i1,2024-01-01\n50,i2,01/15/2024\n",
        "income/home/.DS_Store": "not data",
    }
    data_dir = data(drop_files=make_drop_file_rows(files))
    for _ in range(2):
        jobs.income_ledger(spark, data_dir, work_dir, RUN_DATE)
    warehouse = Warehouse(spark, data_dir, work_dir)
    stored_rows = values(warehouse.read(INCOME), "txn_id", "payer", "other_fields")
    assert stored_rows == [("i1", "Works", {"tax": "7"}), ("i2", None, {})]
    assert read_tabs(warehouse, "income_report")["home"] == [
        ["Date", "Amount", "Key"],
        ["2024-01-15", "50.00", "i2"],
        ["2024-01-01", "100.00", "i1"],
    ]
