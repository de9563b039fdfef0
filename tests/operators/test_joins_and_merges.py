import pytest
from pyspark.sql import functions as F

from hearthbook.operators.joins import join_within_days, lookup_join, salted_lookup_join
from hearthbook.operators.keyed import (
    first_per_key,
    last_seq,
    assign_sequence_numbers,
    unseen,
    upsert,
)
from tests.support import collect_row_multiset, get_executed_plan, values


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 0, with Spark size thresholds lowered."""
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) key", "id"
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        )

    assert "skew=true" not in get_aggregation_plan(skewed.join(counts_df, "key"))
    assert "skew=true" in get_aggregation_plan(lookup_join(skewed, counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 97 END AS key"
    df = spark.range(3000, numPartitions=4).selectExpr(key_expr, "id DIV 10 AS id")
    lookup_df = spark.range(120).selectExpr("nullif(id % 60, 59) AS key", "id AS value")
    salted_df = salted_lookup_join(
        df, lookup_df, "key", how, ["id"] if how == "left" else []
    )
    assert "_lane" in get_executed_plan(salted_df) and collect_row_multiset(
        salted_df
    ) == collect_row_multiset(df.join(lookup_df, "key", how))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_skewed_key_is_partially_deduplicated_before_first_shuffle(spark, skewed):
    deduplicated_df = first_per_key(skewed, ["key"], ["id"])
    plan = get_executed_plan(
        unseen(deduplicated_df, spark.range(5, 900).toDF("key"), ["key"])
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("max_days", [0, 3])
def test_join_within_days_matches_dates_before_and_after_epoch(spark, max_days):
    left_df = spark.range(-12, 12).selectExpr(
        "1 AS key", "date_from_unix_date(int(id)) AS day"
    )
    right_df = left_df.withColumnRenamed("day", "other_day")
    joined_df = join_within_days(
        left_df, right_df, ["key"], ("day", "other_day"), max_days
    )
    expected = [
        (a, b - a)
        for a in range(-12, 12)
        for b in range(-12, 12)
        if abs(a - b) <= max_days
    ]
    assert values(joined_df, "unix_date(day)", "day_shift") == expected


def test_upsert_replaces_entire_row_unless_stored_version_is_newer(spark):
    schema = "id STRING, seq BIGINT, value STRING, pull INT"
    stored = [("absent", 1, "a", 1), ("older", 2, "b", None), ("newer", 3, "c", 9)]
    incoming = [("older", 7, None, 5), ("newer", 8, "x", 5), ("new", 9, "d", 5)]
    dfs = [spark.createDataFrame(rows, schema) for rows in (stored, incoming)]
    assert values(upsert(*dfs, ["id"], version="pull")) == [
        ("absent", 1, "a", 1),
        ("new", 9, "d", 5),
        ("newer", 3, "c", 9),
        ("older", 2, None, 5),
    ]


def test_sequence_numbers_are_unique_and_independent_of_partitioning(spark):
    stored_df = spark.range(10**9, 10**9 + 3).toDF("seq")
    incoming_df = spark.range(5000)
    numbered_rows = values(
        assign_sequence_numbers(incoming_df, last_seq(stored_df), ["id"])
    )
    assert numbered_rows == values(
        assign_sequence_numbers(incoming_df.repartition(3), last_seq(stored_df), ["id"])
    )
    seqs = {seq for _, seq in numbered_rows}
    assert len(seqs) == 5000 and min(seqs) > 10**9 + 2
