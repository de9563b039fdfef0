"""Tests that report jobs prune unused columns and push filters down to the Parquet scan."""

import re

import pytest

from hearthbook import jobs
from tests.support import get_sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain_job(job) -> str:
        job(spark, get_sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_distinct_profile,
        jobs.balance_reconciliation,
        jobs.duplicate_histogram,
        jobs.feed_category_crosswalk,
        jobs.last_purchase,
        jobs.late_arrivals,
        jobs.orphan_references,
        jobs.preview_txns,
    ],
)
def test_unused_payload_columns_are_pruned(plan_of, job):
    schemas = re.findall(r"ReadSchema: .*", plan_of(job))
    assert schemas and not re.search("raw_data|response_body", " ".join(schemas))


@pytest.mark.parametrize(
    "job, condition",
    [
        (jobs.lookup_by_name, "EqualTo(txn_name,MONTHLY SERVICE CHARGE)"),
        (jobs.rolling_spend, "GreaterThan(txn_amount,0.00)"),
        (jobs.credit_utilisation, "EqualTo(account_type,credit)"),
        (jobs.pending_settlement, "EqualTo(feed_kind,transactions)"),
        (jobs.monthly_cash_flow, "StringStartsWith(file_path,income/)"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, condition):
    assert any(
        condition in pushed for pushed in re.findall(r"PushedFilters: .*", plan_of(job))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.fetch_completeness,
        jobs.payload_fields,
        jobs.payload_timestamps,
        jobs.pending_settlement,
    ],
)
def test_json_is_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert plan.count("parseJson") == 1 and "Python" not in plan
