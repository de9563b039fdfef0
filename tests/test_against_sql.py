"""Check jobs with exact results against their reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import EXPECTED_SQL_BY_JOB
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import assert_matches_sql, get_sample_dir, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently since one small job leaves cores idle."""
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "odd rows": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseRowGenerator(1).tables()
        ),
    }

    def compare(job, tables):
        return assert_matches_sql(
            job(spark, data_dirs[tables]), EXPECTED_SQL_BY_JOB[job], data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd rows"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    rows_compared = comparisons[job, tables].result()
    assert rows_compared > 0
