import pytest

from hearthbook import jobs
from hearthbook.sources.review_grid import REVIEW_HEADINGS
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, RAW_TXNS, TRAINING_LABELS
from tests.support import make_review_rows, read_tabs, values


def txn(txn_id, name="SHOP", label="", confirmed=False, **more):
    defaults = {"account_id": "a1", "account_name": "Main", "account_name_parent": "P"}
    defaults |= {"txn_date": "2024-01-09", "txn_amount": "1.00"}
    labels = {"txn_cat": label, "txn_cat_flag": confirmed}
    return {**defaults, "txn_id": txn_id, "txn_name": name, **labels, **more}


def test_sheet_corrections_are_applied_to_ledger(spark, data, work_dir):
    grid = [
        list(REVIEW_HEADINGS),
        ["45292", "12.5", "CAFE 1", "P", "Dining", "True", "t1"],
        ["45293", "8", "FUEL 1", "P", "", "False", "t3"],
        ["oops", "3", "SHOP", "P", "Home", "yes", "t4"],
        ["45294", "1", "NOTE", "P", "Home", "True", "t9"],
        ["45294", "1", "NOTE"],
    ]
    data_dir = data(
        ledger_txns=[txn(txn_id, label="Misc") for txn_id in ("t1", "t3", "t4")],
        review_rows=make_review_rows(1, grid) + make_review_rows(2, grid[:1]),
    )
    assert jobs.import_edits(spark, data_dir, work_dir).count() == 4
    corrected_df = jobs.apply_edits(spark, data_dir, work_dir)
    assert values(
        corrected_df, "txn_id", "txn_date", "txn_amount", "txn_cat", "txn_cat_flag"
    ) == [
        ("t1", "2024-01-01", "12.50", "Dining", True),
        ("t3", "2024-01-02", "8.00", "", False),
        ("t4", "2024-01-09", "3.00", "Home", False),
    ]
    rejected_df = Warehouse(spark, data_dir, work_dir).read_output(
        "quarantine/review_rows"
    )
    assert values(rejected_df, "row_no", "reason") == [(5, "cell_count")]
    restored_df = jobs.restore_ledger(spark, data_dir, work_dir, "before_edits")
    assert values(restored_df, "txn_cat") == [("Misc",)] * 3


@pytest.mark.parametrize(
    "k, cafe, fuel", [(3, "Dining", "Auto"), (10, "Coffee", "Coffee")]
)
def test_prediction_breaks_ties_by_row_order_then_smallest_label(
    spark, data, k, cafe, fuel
):
    examples = {
        "CAFE 1": "Dining",
        "CAFE 2": "Coffee",
        "CAFE 3": "Dining",
        "CAFE 4": "Coffee",
    }
    examples |= {"FUEL 1": "Gas", "FUEL 2": "Auto"}
    data_dir = data(
        training_labels=[txn(name, name, label) for name, label in examples.items()],
        ledger_txns=[txn("1", "CAFE 9"), txn("2", "FUEL 9"), txn("3", None)]
        + [txn("4", "CAFE 9", confirmed=True)],
    )
    predictions_df = jobs.predict_categories(spark, data_dir, k=k)
    assert values(predictions_df, "txn_id", "txn_cat", "predicted") == [
        ("1", cafe, True),
        ("2", fuel, True),
        ("3", "", False),
        ("4", "", False),
    ]


def test_ledger_is_unchanged_without_edits_or_training_data(
    spark, data, tmp_path, work_dir
):
    ledger_df = Warehouse(spark, data(ledger_txns=[txn("t1")])).read(LEDGER)
    Warehouse(spark, tmp_path, work_dir).replace(LEDGER, ledger_df)
    assert values(jobs.apply_edits(spark, tmp_path, work_dir), "changed") == [(False,)]
    assert values(jobs.predict_categories(spark, tmp_path, work_dir), "txn_cat") == [
        ("",)
    ]
    scores_df = jobs.train_category_model(spark, tmp_path, work_dir)
    assert values(scores_df, "predicted_cat", "confidence") == [(None, None)]


def test_training_rows_are_appended_in_id_order_and_relabelling_preserves_order(
    spark, data, work_dir
):
    data_dir = data(
        training_labels=[txn("m", label="Old")],
        ledger_txns=[
            txn(txn_id, label="New", confirmed=True) for txn_id in ("z", "m", "B", "a")
        ],
    )

    def collect_training_rows():
        training_df = Warehouse(spark, data_dir, work_dir).read(TRAINING_LABELS)
        return values(training_df, "seq", "txn_id", "txn_cat")

    jobs.update_training(spark, data_dir, work_dir)
    assert jobs.update_training(spark, data_dir, work_dir).isEmpty()
    appended_rows = [(2, "B", "New"), (3, "a", "New"), (4, "z", "New")]
    assert collect_training_rows() == [(1, "m", "Old"), *appended_rows]
    jobs.relabel_training(spark, data_dir, work_dir)
    assert (
        values(jobs.relabel_training(spark, data_dir, work_dir), "outcome")
        == [("kept",)] * 4
    )
    assert collect_training_rows() == [(1, "m", "New"), *appended_rows]


def test_only_included_parents_are_exported_newest_first(spark, data, work_dir):
    account_rows = [
        ("P", "home", True),
        ("P", "home", True),
        ("Q", "home", False),
        ("R", None, True),
    ]
    columns = ("account_name_parent", "account_sheet", "account_txns_include")
    data_dir = data(
        account_ref=[dict(zip(columns, row)) for row in account_rows],
        ledger_txns=[txn("undated", txn_date=None), txn("old", txn_date="2023-05-01")]
        + [txn(parent, account_name_parent=parent) for parent in "PQRS"],
    )
    jobs.export_review(spark, data_dir, work_dir)
    assert read_tabs(Warehouse(spark, data_dir, work_dir), "review_tabs") == {
        "home": [
            ["Date", "Amount", "Description", "Account", "Category", "Complete", "Key"],
            ["2024-01-09", "1.00", "SHOP", "P", "", "False", "P"],
            ["2023-05-01", "1.00", "SHOP", "P", "", "False", "old"],
            ["", "1.00", "SHOP", "P", "", "False", "undated"],
        ]
    }


def test_deduplication_does_not_overwrite_ledger(spark, data, work_dir):
    data_dir = data(
        ledger_txns=[
            txn("d1", "GYM"),
            txn("d2", "GYM", txn_date="2024-02-09"),
            txn("d3", "CAFE"),
            txn("d3", "CAFE", "Dining", True),
            txn("d4", "TOLL"),
            txn("d5", "CAFE"),
        ],
        blocklist=[
            {"entry_kind": "txn_id", "entry_value": "d5"},
            {"entry_kind": "txn_name", "entry_value": "TOLL"},
        ],
    )
    cleaned_df = jobs.clean_ledger_duplicates(spark, data_dir, work_dir)
    assert values(cleaned_df, "txn_id", "txn_cat") == [("d3", "Dining")]
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert values(warehouse.read_output("ledger_txns_group_sizes")) == [(1, 2), (2, 2)]
    assert not warehouse.has_written(LEDGER)
    cleaned_by_date_df = jobs.clean_ledger_duplicates(
        spark, data_dir, grouping=["txn_date"]
    )
    assert values(cleaned_by_date_df, "txn_id") == [("d2",)]


def test_purge_filters_by_pattern_and_preserves_all_columns(spark, data, work_dir):
    rows = [
        txn("t", account_id=account, raw_data="{}")
        for account in ("old_1", "bold", None)
    ]
    data_dir = data(raw_txns=rows)
    jobs.purge_accounts_like(spark, data_dir, work_dir, pattern="^old")
    remaining_df = Warehouse(spark, data_dir, work_dir).read(RAW_TXNS)
    assert values(remaining_df, "account_id", "raw_data") == [
        (None, "{}"),
        ("bold", "{}"),
    ]
