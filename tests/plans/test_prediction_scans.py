from hearthbook import jobs
from tests.plans.test_ledger import txn
from tests.support import values
from tests.writes import watching_writes


def test_prediction_joins_ledger_with_corrections_once(spark, data, work_dir):
    data_dir = data(
        ledger_txns=[txn("open"), txn("edited")],
        sheet_edits=[{"txn_id": "edited", "txn_cat": "Gas"}],
        training_labels=[{"txn_id": "x", "txn_name": "CAFE 1", "txn_cat": "Dining"}],
    )
    jobs.apply_edits(spark, data_dir, work_dir)
    with watching_writes() as writes:
        ledger_df = jobs.predict_categories(spark, data_dir, work_dir)
    assert values(ledger_df, "txn_id", "txn_cat") == [
        ("edited", "Gas"),
        ("open", "Dining"),
    ]
    assert writes.readers_of(".changes") == 1
