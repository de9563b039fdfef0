"""A stream ends with the same result however its batches fall and wherever it is stopped."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthbook import jobs
from hearthbook.tables import DROP_FILES, FEED_RESPONSES, RAW_TXNS, REVIEW_ROWS
from tests.expected import EXPECTED_SQL_BY_JOB
from tests.odd_rows import EdgeCaseRowGenerator
from tests.stops import run_with_injected_failures
from tests.support import build_arrow_table, assert_matches_sql

# Each stream with the table that it follows and the column by which that arrives.
STREAMS = {
    jobs.stream_ingest_txns: (FEED_RESPONSES, "fetch_id"),
    jobs.stream_balance_snapshots: (FEED_RESPONSES, "fetch_id"),
    jobs.stream_source_health: (FEED_RESPONSES, "fetch_id"),
    jobs.stream_edits: (REVIEW_ROWS, "pull_id"),
    jobs.stream_statement_files: (DROP_FILES, "file_id"),
    jobs.stream_categorise_txns: (RAW_TXNS, "seq"),
    jobs.stream_daily_net: (RAW_TXNS, "seq"),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_three_batches_with_stops_between_the_writes(spark, data, work_dir, job):
    table, arrival = STREAMS[job]
    tables = EdgeCaseRowGenerator(3).tables()
    data_dir = data(**tables)
    folder = Path(data_dir) / f"{table.name}.parquet"
    folder.unlink()
    folder.mkdir()
    arrivals = sorted({row[arrival] for row in tables[table.name]})
    batch_of = {
        value: 3 * place // len(arrivals) for place, value in enumerate(arrivals)
    }

    def land(batch):
        rows = [row for row in tables[table.name] if batch_of[row[arrival]] == batch]
        pq.write_table(build_arrow_table(table, rows), folder / f"{batch}.parquet")
        os.utime(folder / f"{batch}.parquet", (10**9 + batch,) * 2)

    def run():
        return job(spark, data_dir, work_dir, files_per_batch=1)

    land(0)
    assert_matches_sql(run(), EXPECTED_SQL_BY_JOB[job], data_dir)
    land(1)
    land(2)
    result, stops = run_with_injected_failures(run)
    assert stops >= 1
    assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], data_dir)
