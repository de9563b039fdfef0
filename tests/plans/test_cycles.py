import json
import shutil
from datetime import date

import pytest

from hearthbook import cli, jobs
from hearthbook.plans.cycles import sql
from hearthbook.plans.ingest.sql import SYNC_REPORT
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import (
    BALANCE_HISTORY,
    LEDGER,
    REVIEW_ROWS,
    STATEMENT_TXNS,
    STORED_TABLES,
    TRAINING_LABELS,
)
from tests.odd_rows import EdgeCaseRowGenerator
from tests.stops import run_with_injected_failures
from tests.support import (
    assert_matches_sql,
    collect_row_multiset,
    item,
    make_feed_response,
    values,
)


def test_ledger_refresh_recovers_from_failure_at_every_write(spark, data, work_dir):
    data_dir = data(**EdgeCaseRowGenerator(2).tables())
    ledger_df, failure_count = run_with_injected_failures(
        lambda: jobs.refresh_ledger(spark, data_dir, work_dir)
    )
    assert failure_count >= 7
    assert_matches_sql(ledger_df, sql.REFRESHED_LEDGER, data_dir)
    warehouse = Warehouse(spark, data_dir, work_dir)
    input_warehouse = Warehouse(spark, data_dir)
    assert_matches_sql(warehouse.read_output("sync_report"), SYNC_REPORT, data_dir)
    for table in STORED_TABLES:
        assert collect_row_multiset(
            warehouse.read(table, "before_refresh")
        ) == collect_row_multiset(input_warehouse.read(table))
    for name in (
        "quarantine/feed_txns",
        "quarantine/manual_txns",
        BALANCE_HISTORY.name,
    ):
        assert set(collect_row_multiset(warehouse.read_output(name)).values()) == {1}


def test_statement_refresh_recovers_from_failure_at_every_write(spark, data, work_dir):
    data_dir = data(**EdgeCaseRowGenerator(2).tables())
    lines_df, failure_count = run_with_injected_failures(
        lambda: jobs.refresh_statements(spark, data_dir, work_dir)
    )
    assert failure_count >= 3
    assert_matches_sql(lines_df, sql.REFRESHED_STATEMENTS, data_dir)
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert warehouse.read(STATEMENT_TXNS, "2024-06-10_import").isEmpty()
    exported_df = warehouse.read(STATEMENT_TXNS, "2024-06-30_categories")
    assert set(values(exported_df, "added_in", "txn_cond_fmt")) == {(1, "New")}
    categorised_df = warehouse.read(STATEMENT_TXNS).filter("added_in = 1")
    assert collect_row_multiset(
        warehouse.read(STATEMENT_TXNS, "2024-06-30_import")
    ) == collect_row_multiset(categorised_df)


def test_end_to_end_file_ingestion_and_review_round_trip(spark, tmp_path, work_dir):
    inbox = tmp_path / "in box é"

    def write_inbox_file(path, text):
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_text(text, encoding="utf-8")

    def write_feed_responses(fetch_id, *items):
        account = {"account_id": "a1", "balances": {"current": 100}}
        bodies = {"accounts": [account], "transactions": list(items)}
        pages = [
            make_feed_response(fetch_id, kind, body) for kind, body in bodies.items()
        ]
        write_inbox_file(f"feed/{fetch_id}.json", "\n".join(map(json.dumps, pages)))

    write_inbox_file("feed_sources.csv", "source_name,is_linked\nP,true\n")
    write_inbox_file(
        "account_ref.csv",
        "account_name_parent,account_sheet,account_txns_include\nP,é/1,True\n",
    )
    write_inbox_file("drop/history/old 50% é.csv", "txn_desc,txn_cat\nCAFE 1,Dining\n")
    write_feed_responses(1, item("t1", 4), item("t2", 6))
    folders = (str(inbox), work_dir)
    date_range = (date(2024, 1, 1), date(2024, 1, 5))
    jobs.land_inbox(spark, *folders)
    initial_df = jobs.first_load(spark, *folders, *date_range)
    assert values(initial_df, "txn_id", "txn_cat") == [
        ("t1", "Dining"),
        ("t2", "Dining"),
    ]

    warehouse = Warehouse(spark, *folders)
    shutil.copytree(*warehouse.folders("review_tabs"), inbox / "sheets")
    for tab in inbox.glob("sheets/*/*.csv"):
        reviewed_csv = tab.read_text().replace("Dining,False", "Coffee,True")
        tab.write_text(reviewed_csv.replace("2024-01-02", "2024-01-03"))
    write_feed_responses(2, item("t2", 99), item("t3", 5))
    landed_counts = dict(
        jobs.land_inbox(spark, *folders).groupBy("kind").count().collect()
    )
    assert (landed_counts["feed"], landed_counts["file"]) == (4, 1)

    refreshed_df = jobs.refresh_ledger(spark, *folders, *date_range)
    columns = ["txn_id", "txn_date", "txn_amount", "txn_cat", "txn_cat_flag", "is_new"]
    assert values(refreshed_df, *columns) == [
        ("t1", "2024-01-03", "4.00", "Coffee", True, False),
        ("t2", "2024-01-03", "6.00", "Coffee", True, False),
        ("t3", "2024-01-02", "5.00", "Coffee", False, True),
    ]
    assert set(values(warehouse.read(REVIEW_ROWS), "tab_name")) == {("é/1",)}
    training_rows = values(warehouse.read(TRAINING_LABELS), "seq", "txn_id")
    assert training_rows == [(1, "old 50% é.csv:0"), (2, "t1"), (3, "t2")]
    assert {"before_build", "before_edits", "before_predict"} <= set(
        warehouse.backups(LEDGER)
    )


def test_malformed_reference_row_fails_ingestion(spark, tmp_path, work_dir):
    (tmp_path / "feed_sources.csv").write_text("source_name,is_linked\nP,perhaps\n")
    with pytest.raises(Exception, match="bad_is_linked in P,perhaps"):
        jobs.land_inbox(spark, str(tmp_path), work_dir)


def test_cli_passes_typed_options_to_job(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = data(
        raw_txns=[{"txn_id": "t", "raw_data": '{"tips": [1.5, 2], "note": "x"}'}]
    )
    fields = json.dumps(
        {"tips": ["$.tips", "ARRAY<DOUBLE>"], "note": ["$.note", "INT"]}
    )
    output = str(tmp_path / "result")
    cli.main(
        [
            "payload_fields",
            "--data-dir",
            data_dir,
            "--fields",
            fields,
            "--output",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "tips", "note") == [([1.5, 2.0], None)]

    arguments = "refresh_ledger --data-dir in --end 2024-03-31 --no-balances".split()
    options = cli.build_parser().parse_args(arguments)
    assert options.job is jobs.refresh_ledger
    assert (options.end, options.balances) == (date(2024, 3, 31), False)


def test_cli_date_defaults_are_relative_to_today():
    options = cli.build_parser().parse_args("run_statement_cycle --data-dir in".split())
    assert abs((options.as_of - date.today()).days) <= 1
    assert options.start == date(options.as_of.year - 2, 12, 20)
