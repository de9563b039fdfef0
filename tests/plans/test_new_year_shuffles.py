from hearthbook import jobs
from hearthbook.plans.cleanup.sql import ARCHIVED_AND_RETAINED
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import assert_matches_sql
from tests.writes import watching_writes


def test_transactions_are_archived_and_removed_without_being_shuffled(
    spark, data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = data(**EdgeCaseRowGenerator(4).tables())
    with watching_writes() as writes:
        counts_df = jobs.start_new_year(spark, data_dir)
    assert assert_matches_sql(counts_df, ARCHIVED_AND_RETAINED, data_dir)
    assert writes.shuffles_of("txn_id") and not writes.shuffles_of("txn_amount")
