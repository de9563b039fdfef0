"""Restarts and later runs must not lose a backup, undo a purge, or reprocess the full history."""

from datetime import date
from unittest.mock import patch

import pytest

from hearthbook import jobs
from hearthbook.sources import feed
from hearthbook.sources.review_grid import REVIEW_HEADINGS
from hearthbook.sources.warehouse import PREVIOUS_BACKUP, Warehouse
from hearthbook.tables import INCOME, LEDGER, RAW_TXNS, STATEMENT_TXNS, STORED_TABLES
from tests.odd_rows import EdgeCaseRowGenerator
from tests.stops import run_with_injected_failures
from tests.support import (
    collect_row_multiset,
    make_drop_file_rows,
    item,
    make_review_rows,
    make_feed_response,
    values,
)


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.import_statements, STATEMENT_TXNS),
        (jobs.income_ledger, INCOME),
        (jobs.apply_edits, LEDGER),
        (jobs.adopt_cleaned_tables, LEDGER),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_backup_preserves_original_table_across_restarts(
    spark, data, work_dir, job, table
):
    data_dir = data(**EdgeCaseRowGenerator(2).tables())
    _, failure_count = run_with_injected_failures(
        lambda: job(spark, data_dir, work_dir)
    )
    warehouse = Warehouse(spark, data_dir, work_dir)
    original_df = Warehouse(spark, data_dir).read(table)
    [label] = set(warehouse.backups(table)) - {PREVIOUS_BACKUP}
    assert failure_count and collect_row_multiset(
        warehouse.read(table, label)
    ) == collect_row_multiset(original_df) != collect_row_multiset(
        warehouse.read(table)
    )


def test_subsequent_refreshes_are_incremental(spark, data, work_dir):
    items = [
        item("old", 3, date="2023-12-02"),
        item("dec", 1, date="2023-12-30"),
        item("jan", 2),
    ]
    tables = {
        "feed_sources": [{"source_name": "P", "is_linked": True}],
        "account_info": [{"account_id": "a1"}],
        "feed_responses": [
            make_feed_response(5, "transactions", items, window_start="2023-12-01")
        ],
        "drop_files": make_drop_file_rows(
            {"manual/txns/a.csv": "txn_id,account_id\nm1,MANUAL_1\n"}
        ),
    }
    data_dir = data(**tables)
    date_range = {"start": date(2023, 12, 15), "end": date(2024, 1, 5)}
    assert values(
        jobs.refresh_ledger(spark, data_dir, work_dir, **date_range), "txn_id"
    ) == [
        ("dec",),
        ("jan",),
    ]
    jobs.purge_accounts_like(spark, data_dir, work_dir)
    warehouse = Warehouse(spark, data_dir, work_dir)
    folders_before = [warehouse.folders(table.name) for table in STORED_TABLES]
    with patch.object(
        feed, "parse_responses", side_effect=AssertionError("parsed again")
    ):
        jobs.refresh_ledger(spark, data_dir, work_dir, **date_range)
    assert [warehouse.folders(table.name) for table in STORED_TABLES] == folders_before
    assert values(warehouse.read(RAW_TXNS), "txn_id") == [("dec",), ("jan",)]

    ledger_folders_before = warehouse.folders(LEDGER.name)
    tables["feed_responses"].append(
        make_feed_response(4, "transactions", [item("late", 7)])
    )
    edit = ["45293", "9", "", "", "Dining", "False", "jan"]
    next_data_dir = data(
        **tables, review_rows=make_review_rows(1, [list(REVIEW_HEADINGS), edit])
    )
    ledger_df = jobs.refresh_ledger(
        spark, next_data_dir, work_dir, **date_range, manual_files=False
    )
    assert values(ledger_df, "txn_id", "int(txn_amount)") == [
        ("dec", 1),
        ("jan", 9),
        ("late", 7),
    ]
    folders = warehouse.folders(LEDGER.name)
    assert folders[: len(ledger_folders_before)] == ledger_folders_before
    assert [
        spark.read.parquet(folder).count()
        for folder in folders[len(ledger_folders_before) :]
    ] == [1, 1]
    assert values(warehouse.read(RAW_TXNS), "count(DISTINCT seq)") == [(3,)]
