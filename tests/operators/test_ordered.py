import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from hearthbook.operators.ordered import (
    lower_median,
    number_rows,
    running_total,
    with_previous_row,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

RNG = random.Random(5)
KEYS = ["hot"] * 6 + ["a", "b", "z", None]
ROWS = [
    (RNG.choice(KEYS), step, RNG.choice([None, *range(-5, 30)])) for step in range(600)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        RNG.sample(ROWS, len(ROWS)), "key STRING, step INT, value INT"
    )


def group_rows_by_key():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def collect_results_by_step(df):
    return {row.step: row.result for row in df.collect()}


def test_row_numbers_are_consecutive_when_group_spans_partitions(rows):
    expected = {
        row[1]: n
        for group in group_rows_by_key()
        for n, row in enumerate(reversed(group), start=1)
    }
    assert (
        collect_results_by_step(number_rows(rows, ["key"], [F.desc("step")], "result"))
        == expected
    )


def test_row_numbers_are_global_without_keys(rows):
    assert collect_results_by_step(number_rows(rows, [], ["step"], "result")) == {
        s: s + 1 for _, s, _ in ROWS
    }


def test_skewed_group_is_split_across_partitions(rows):
    numbered_df = number_rows(rows, ["key"], ["step"], "result")
    rows_with_partition_id = numbered_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == "hot"}) >= 3


def test_running_total_treats_nulls_as_zero(rows):
    expected = {
        row[1]: cumulative_sum
        for group in group_rows_by_key()
        for row, cumulative_sum in zip(
            group, accumulate(value or 0 for _, _, value in group)
        )
    }
    assert (
        collect_results_by_step(
            running_total(rows, ["key"], ["step"], "value", "result")
        )
        == expected
    )


def test_with_previous_row_distinguishes_null_value_from_missing_row(rows):
    expected = {
        row[1]: None if previous_row is None else (previous_row[2],)
        for group in group_rows_by_key()
        for previous_row, row in zip([None, *group], group)
    }
    assert (
        collect_results_by_step(
            with_previous_row(rows, ["key"], "step", ["value"], "result")
        )
        == expected
    )


def test_lower_median_matches_statistics_median_low(spark):
    samples = {
        "even": [1, 2, 3, 4],
        "one": [7],
        "wide": [RNG.randrange(300) for _ in range(900)],
    }
    histogram = [
        (key, value, count, len(sample))
        for key, sample in samples.items()
        for value, count in Counter(sample).items()
    ]
    df = spark.createDataFrame(
        histogram, "key STRING, value INT, row_count INT, group_size INT"
    )
    actual = dict(lower_median(df, ["key"], "value", "median").collect())
    assert actual == {
        key: statistics.median_low(sample) for key, sample in samples.items()
    }
