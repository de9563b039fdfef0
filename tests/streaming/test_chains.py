"""Tests for chained streams, including how they handle a cleanup between micro-batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthbook import jobs
from hearthbook.plans.categories.label_index import get_index_table
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming import runner
from hearthbook.streaming.sql import LEDGER_ACROSS_CLEANUP_SQL
from hearthbook.tables import FEED_RESPONSES
from tests.odd_rows import EdgeCaseRowGenerator
from tests.stops import run_with_injected_failures
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    item,
    make_feed_response,
    values,
)


@pytest.fixture
def folders(data, work_dir):
    existing_txn = {
        "txn_id": "t0",
        "account_id": "a1",
        "txn_date": "2023-12-30",
        "txn_amount": "1",
    }
    data_dir = data(
        feed_sources=[{"source_name": "P", "is_linked": True}],
        account_info=[{"account_id": "a1", "account_name_parent": "P"}],
        raw_txns=[existing_txn],
        training_labels=[{"txn_id": "x", "txn_name": "CAFE 1", "txn_cat": "Dining"}],
    )
    Path(data_dir, "feed_responses.parquet").unlink()
    Path(data_dir, "feed_responses.parquet").mkdir()
    return data_dir, work_dir


def write_feed_responses(folders, *responses):
    path = Path(
        folders[0], "feed_responses.parquet", f"{responses[0]['fetch_id']}.parquet"
    )
    pq.write_table(build_arrow_table(FEED_RESPONSES, responses), path)


def test_ingested_row_propagates_to_totals_and_ledger(spark, folders):
    assert values(jobs.stream_daily_net(spark, *folders)) == [
        ("P", "2023-12-30", 1, "1.00")
    ]
    [december_dir] = Warehouse(spark, *folders).folders("daily_net")

    write_feed_responses(
        folders, make_feed_response(1, "transactions", [item("t1", 4)])
    )
    jobs.stream_ingest_txns(spark, *folders)
    assert values(jobs.stream_daily_net(spark, *folders))[1:] == [
        ("P", "2024-01-02", 1, "4.00")
    ]
    assert december_dir in Warehouse(spark, *folders).folders("daily_net")
    inserted_df = jobs.stream_categorise_txns(spark, *folders)
    assert values(inserted_df, "txn_id", "txn_cat") == [("t0", ""), ("t1", "Dining")]


def test_txn_with_late_arriving_account_is_deferred_across_restarts(spark, folders):
    write_feed_responses(
        folders,
        make_feed_response(
            1, "transactions", [item("t1", 4), item("t2", 5, account_id="a2")]
        ),
    )
    first_df = jobs.stream_feed_to_ledger(spark, *folders)
    assert values(first_df, "txn_id", "day_net") == [("t0", "1.00"), ("t1", "4.00")]

    write_feed_responses(
        folders, make_feed_response(2, "accounts", [{"account_id": "a2"}])
    )
    second_df, restarts = run_with_injected_failures(
        lambda: jobs.stream_feed_to_ledger(spark, *folders)
    )
    assert restarts >= 3
    assert values(second_df, "txn_id", "day_net") == [
        ("t0", "1.00"),
        ("t1", "9.00"),
        ("t2", "9.00"),
    ]


def test_purged_rows_are_removed_from_totals_and_later_fetches_are_ingested(
    spark, folders
):
    warehouse = Warehouse(spark, *folders)
    accounts = [{"account_id": "MANUAL_1"}]
    manual_items = [
        item("m1", 100, account_id="MANUAL_1"),
        item("m2", 50, account_id="MANUAL_2"),
    ]
    write_feed_responses(
        folders,
        make_feed_response(1, "accounts", accounts),
        make_feed_response(1, "transactions", manual_items),
    )
    assert values(jobs.stream_feed_to_ledger(spark, *folders), "txn_id") == [
        ("m1",),
        ("t0",),
    ]
    index_dirs = warehouse.folders(get_index_table().name)

    jobs.purge_accounts_like(spark, *folders)
    new_items = [item(f"n{n}", 1) for n in range(10)]
    accounts = [{"account_id": "MANUAL_2"}]
    write_feed_responses(
        folders,
        make_feed_response(2, "accounts", accounts),
        make_feed_response(2, "transactions", new_items),
    )
    assert values(jobs.stream_feed_to_ledger(spark, *folders), "txn_id", "day_net") == [
        ("m1", "10.00"),
        *((f"n{n}", "10.00") for n in range(10)),
        ("t0", "1.00"),
    ]
    assert warehouse.folders(get_index_table().name) == index_dirs


def test_streams_reflect_cleanup_whether_started_before_or_after(spark, data, work_dir):
    def make_txn(txn_id, amount, account="a1"):
        fields = {"txn_id": txn_id, "txn_amount": amount, "account_id": account}
        return {**fields, "txn_name": "SHOP", "txn_date": "2024-01-02"}

    data_dir = data(
        account_info=[
            {"account_id": a, "account_name_parent": "P"} for a in ("a1", "MANUAL_1")
        ],
        raw_txns=[
            make_txn("ok", "1"),
            make_txn("bad", "20"),
            make_txn("two", "300", "MANUAL_1"),
            make_txn("two", "4"),
        ],
        blocklist=[{"entry_kind": "txn_id", "entry_value": "bad"}],
    )
    assert values(jobs.stream_daily_net(spark, data_dir, work_dir), "net_amount") == [
        ("321.00",)
    ]
    removed_df = jobs.purge_and_clean(spark, data_dir, work_dir)
    assert values(removed_df, "txn_id", "reason") == [
        ("bad", "blocked_id"),
        ("two", "purged"),
    ]
    totals_df, restarts = run_with_injected_failures(
        lambda: jobs.stream_daily_net(spark, data_dir, work_dir)
    )
    assert restarts >= 3 and values(totals_df, "txn_count", "net_amount") == [
        (2, "5.00")
    ]
    ledger_df = jobs.stream_categorise_txns(spark, data_dir, work_dir)
    assert values(ledger_df, "txn_id", "txn_amount") == [
        ("ok", "1.00"),
        ("two", "4.00"),
    ]


def test_stream_across_cleanup_matches_sql_after_restarts(spark, data, work_dir):
    tables = EdgeCaseRowGenerator(4).tables()
    for page in tables["feed_responses"]:
        if page["fetch_id"] > 350:
            page["fetched_at"] = "2024-06-17T00:00:00"
    data_dir = data(**tables)
    job = partial(jobs.stream_across_cleanup, spark, data_dir, work_dir)
    ledger_df, restarts = run_with_injected_failures(job, only="raw_txns")
    assert restarts >= 3 and assert_matches_sql(
        ledger_df, LEDGER_ACROSS_CLEANUP_SQL, data_dir
    )


def test_long_running_stream_processes_source_files_and_appends(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(runner, "_WORK_FOLDER_SECONDS", 1)
    warehouse = Warehouse(spark, *folders)
    seen_ids = []

    def process_batch(batch_df):
        seen_ids.extend(row.fetch_id for row in batch_df.collect())

    def wait_for_fetches(expected_ids):
        deadline = time.monotonic() + 120
        while len(seen_ids) < len(expected_ids) and time.monotonic() < deadline:
            time.sleep(0.2)
        assert seen_ids == expected_ids

    write_feed_responses(folders, make_feed_response(1, "accounts", []))
    append_df = spark.createDataFrame(
        build_arrow_table(FEED_RESPONSES, [make_feed_response(2, "accounts", [])])
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            runner.follow,
            warehouse,
            "x",
            FEED_RESPONSES,
            process_batch,
            None,
            "1 second",
        )
        try:
            wait_for_fetches([1])
            warehouse.append(FEED_RESPONSES, append_df)
            wait_for_fetches([1, 2])
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert seen_ids == [1, 2]
