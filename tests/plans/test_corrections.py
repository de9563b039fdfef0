"""Edits and predictions write only the changed rows, and labels are indexed only once."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq

from hearthbook import jobs
from hearthbook.plans.categories import label_index as indexing
from hearthbook.plans.categories.label_index import get_index_table, label_index
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, SHEET_EDITS, TRAINING_LABELS
from tests.brute_force import generate_descriptions, edit_distance
from tests.plans.test_ledger import txn
from tests.support import collect_row_multiset, read_tabs, values

LOG_COLUMNS = ("txn_id", "revision", "cause", "txn_cat", "txn_amount")


def test_writes_only_changed_rows_and_reads_latest_revision(spark, data, work_dir):
    ledger_rows = [
        txn(f"t{n}", label="Misc", txn_date=f"2023-{n % 12 + 1:02}-01")
        for n in range(500)
    ]
    data_dir = data(
        ledger_txns=[*ledger_rows, txn("new", txn_date=None)],
        sheet_edits=[
            {"txn_id": "t1", "txn_amount": "7.00"},
            {"txn_id": "t2", "txn_cat": ""},
            {"txn_id": "t3", "txn_cat": "Misc"},
        ],
        training_labels=[txn("x", label="Shops")],
    )
    expected_log = [
        ("new", 2, "guess", "Shops", "1.00"),
        ("t1", 1, "edit", "Misc", "7.00"),
        ("t2", 1, "edit", "", "1.00"),
        ("t2", 2, "guess", "Shops", "1.00"),
    ]
    assert (
        values(jobs.ledger_corrections(spark, data_dir, work_dir), *LOG_COLUMNS)
        == expected_log
    )
    warehouse = Warehouse(spark, data_dir, work_dir)
    input_folder, *change_folders = warehouse.folders(LEDGER.name)
    assert input_folder == warehouse.given_folder(LEDGER)
    assert [len(pq.read_table(folder)) for folder in change_folders] == [2, 2]

    changed_df = warehouse.read(LEDGER).filter("txn_cat != 'Misc' OR txn_amount != 1")
    assert values(changed_df, "txn_id", "txn_cat", "txn_amount", "txn_date") == [
        ("new", "Shops", "1.00", None),
        ("t1", "Misc", "7.00", "2023-02-01"),
        ("t2", "Shops", "1.00", "2023-03-01"),
    ]
    uncategorised_df = warehouse.read(LEDGER, "before_predict").filter("txn_cat = ''")
    assert values(uncategorised_df, "txn_id") == [("new",), ("t2",)]

    rows_before = collect_row_multiset(warehouse.read(LEDGER))
    assert jobs.fold_changes(spark, data_dir, work_dir).filter("folded").isEmpty()
    compacted_df = jobs.fold_changes(spark, data_dir, work_dir, share=0.001).filter(
        "folded"
    )
    assert values(compacted_df, "table_name", "changes") == [("ledger_txns", 4)]
    assert (
        len(warehouse.folders(LEDGER.name)) == 1
        and collect_row_multiset(warehouse.read(LEDGER)) == rows_before
    )


def test_rewrites_only_review_tabs_with_edits(spark, data, work_dir):
    account_defaults = {"account_txns_include": True}
    data_dir = data(
        account_ref=[
            {**account_defaults, "account_name_parent": p, "account_sheet": p}
            for p in "PQR"
        ],
        ledger_txns=[txn(parent, account_name_parent=parent) for parent in "PQR"],
        sheet_edits=[{"txn_id": "Q", "txn_cat": "Home"}],
    )
    first_run_df = jobs.update_review_tabs(spark, data_dir, work_dir)
    assert values(first_run_df) == [("P", 1, False), ("Q", 1, True), ("R", 1, False)]
    warehouse = Warehouse(spark, data_dir, work_dir)
    categories = {
        tab: rows[1][4] for tab, rows in read_tabs(warehouse, "review_tabs").items()
    }
    assert categories == {"P": "", "Q": "Home", "R": ""}

    folders_before = warehouse.folders("review_tabs")
    assert (
        jobs.update_review_tabs(spark, data_dir, work_dir).filter("rewritten").isEmpty()
    )
    assert warehouse.folders(
        "review_tabs"
    ) == folders_before and not warehouse.has_written(SHEET_EDITS)


def test_incremental_index_matches_brute_force_without_rebuilding(
    spark, data, work_dir
):
    rng = random.Random(5)
    names = [*["TOLL"] * 5, *generate_descriptions(rng, 150), "TOLL"]
    queries = generate_descriptions(rng, 30)
    training_rows = [(seq, f"t{seq}", name, "a") for seq, name in enumerate(names)]
    warehouse = Warehouse(spark, data(), work_dir)
    queries_df = spark.createDataFrame([(text,) for text in queries], "text STRING")

    def assert_matches_brute_force(rows):
        neighbours_df = (
            label_index(warehouse, 3)
            .nearest(queries_df)
            .selectExpr("text", "neighbours.seq")
        )
        expected = {
            q: sorted(rows, key=lambda row: edit_distance(q, row[2]))[:3]
            for q in queries
        }
        assert dict(neighbours_df.collect()) == {
            q: [row[0] for row in expected[q]] for q in queries
        }

    for batch in (training_rows[:90], training_rows[90:]):
        warehouse.append(
            TRAINING_LABELS, spark.createDataFrame(batch, TRAINING_LABELS.ddl), "less"
        )
        entries_df = label_index(warehouse, 3).entries
    assert len(warehouse.folders(get_index_table(3).name)) == 2
    assert entries_df.filter("text = 'TOLL'").count() == 1
    with patch.object(
        indexing, "as_examples", side_effect=AssertionError("indexed again")
    ):
        assert_matches_brute_force(training_rows)
    warehouse.restore(TRAINING_LABELS, "less")
    assert_matches_brute_force(training_rows[:90])
