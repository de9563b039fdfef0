from hearthbook import jobs
from hearthbook.streaming.sql import LEDGER_ACROSS_CLEANUP_SQL
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import assert_matches_sql
from tests.writes import watching_writes


def test_payloads_are_shuffled_only_to_assign_seq_to_new_txns(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = data(**EdgeCaseRowGenerator(4).tables())
    with watching_writes() as writes:
        ledger_df = jobs.stream_across_cleanup(spark, data_dir)
    assert assert_matches_sql(ledger_df, LEDGER_ACROSS_CLEANUP_SQL, data_dir)
    txn_shuffles = [columns for columns in writes.shuffles if "txn_id" in columns]
    assert txn_shuffles and not any("entry" in columns for columns in txn_shuffles)
    assert not any({"seq", "raw_data"} <= columns for columns in txn_shuffles)
