"""Streaming deduplication uses key state that stays in sync with changes to the target table."""

from contextlib import closing
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hearthbook import jobs
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.key_state import KeyState
from hearthbook.tables import FEED_RESPONSES, RAW_TXNS
from tests.stops import run_with_injected_failures
from tests.support import build_arrow_table, item, make_feed_response, values


@pytest.fixture
def books(spark, data, work_dir):
    data_dir = data(
        feed_sources=[{"source_name": "P", "is_linked": True}],
        raw_txns=[{"txn_id": f"t{n % 3}"} for n in range(5)],
    )
    Path(data_dir, "feed_responses.parquet").unlink()
    Path(data_dir, "feed_responses.parquet").mkdir()
    return Warehouse(spark, data_dir, work_dir)


def ids(warehouse, start, end):
    return warehouse.spark.range(start, end).selectExpr("'t' || id AS txn_id")


def write_feed_page(warehouse, fetch_id, items, **overrides):
    page = make_feed_response(fetch_id, "transactions", items, **overrides)
    path = Path(warehouse.data_dir, "feed_responses.parquet", f"{fetch_id}.parquet")
    pq.write_table(build_arrow_table(FEED_RESPONSES, [page]), path)


def test_batch_does_not_rescan_old_keys_and_deduplicates_late_rows(spark, books):
    def run_stream():
        return jobs.stream_ingest_txns(
            spark, books.data_dir, books.work_dir, files_per_batch=1
        )

    write_feed_page(books, 1, [item("t0", 1), item("t3", 1)])
    write_feed_page(books, 2, [item("t3", 2), item("t4", 2)])
    assert values(run_stream(), "txn_id", "fetch_id") == [("t3", 1), ("t4", 2)]

    scanned_folders = []
    original_scan = Warehouse._scan

    def scan_spy(self, table, folders):
        scanned_folders.extend(
            folders if table.columns == RAW_TXNS.only("txn_id").columns else []
        )
        return original_scan(self, table, folders)

    late_txns = [
        item(txn_id, 3, date="2001-01-01") for txn_id in ("t1", "t3", "t4", "t5")
    ]
    write_feed_page(
        books, 3, late_txns, window_start="2001-01-01", fetched_at="2034-01-01T00:00:00"
    )
    with patch.object(Warehouse, "_scan", scan_spy):
        assert values(run_stream(), "txn_id", "fetch_id") == [
            ("t3", 1),
            ("t4", 2),
            ("t5", 3),
        ]
    assert scanned_folders == books.folders(RAW_TXNS.name)[2:3]
    assert not Path(books.work_dir, "keys").exists()


def test_backfill_recovers_from_failure_and_stream_reuses_its_state(spark, books):
    job_dirs = books.data_dir, books.work_dir
    write_feed_page(
        books, 1, [item("t0", 1), item("t3", 1)], fetched_at="2024-01-07T23:59:59"
    )
    write_feed_page(
        books,
        2,
        [item("t3", 2), item("t4", 2), item("t5", 2)],
        fetched_at="2024-01-08T00:00:00",
    )
    report_df, failure_count = run_with_injected_failures(
        lambda: jobs.backfill_feed(spark, *job_dirs), RAW_TXNS.name
    )
    assert failure_count == 1
    assert values(report_df) == [
        ("raw_txns", "2024-01-01", 2, 1),
        ("raw_txns", "2024-01-08", 3, 2),
    ]
    streamed_df = jobs.stream_ingest_txns(spark, *job_dirs)
    assert values(streamed_df, "txn_id", "fetch_id") == [
        ("t3", 1),
        ("t4", 2),
        ("t5", 2),
    ]
    assert len(list(Path(books.work_dir, "key_state", RAW_TXNS.name).iterdir())) == 1


def test_small_table_caps_state_partitions_at_default_parallelism(
    spark, books, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    with closing(KeyState(books, RAW_TXNS)) as state:
        assert values(state.unseen(ids(books, 2, 4))) == [("t3",)]
    state_store_dirs = Path(books.work_dir, "key_state").glob(
        "*/*/checkpoint/state/0/[0-9]*"
    )
    assert len(list(state_store_dirs)) == spark.sparkContext.defaultParallelism


def test_state_reflects_external_appends_and_restores(spark, books):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with closing(KeyState(books, RAW_TXNS)) as state:
        assert values(state.unseen(ids(books, 2, 5))) == [("t3",), ("t4",)]
        books.append(RAW_TXNS, ids(books, 4, 6), "monday")
        assert values(state.unseen(ids(books, 2, 7))) == [("t3",), ("t6",)]
        assert values(state.unseen(ids(books, 0, 0))) == []
        assert values(state.unseen(ids(books, 0, 3))) == []
        books.restore(RAW_TXNS, "monday")
        assert values(state.unseen(ids(books, 2, 5))) == [("t3",), ("t4",)]
    assert spark.conf.get(provider_key, None) is None


def test_interrupted_lookup_does_not_leak_into_next_run(books):
    with closing(KeyState(books, RAW_TXNS)) as state:
        state.unseen(ids(books, 0, 1))
        state._query.stop()
        with pytest.raises(RuntimeError, match="stopped during a batch"):
            state.unseen(ids(books, 3, 5))
    books.append(RAW_TXNS, ids(books, 3, 4))
    with closing(KeyState(books, RAW_TXNS)) as state:
        assert values(state.unseen(ids(books, 0, 5))) == [("t4",)]
    assert len(list(Path(books.work_dir, "key_state", RAW_TXNS.name).iterdir())) == 1
