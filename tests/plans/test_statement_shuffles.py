from hearthbook import jobs
from tests.support import make_drop_file_rows, values
from tests.writes import watching_writes


def test_incremental_import_numbers_lines_in_one_shuffle(spark, data, work_dir):
    def make_data_dir(*lines):
        text = "\n".join(["Date,Description,Amount", *lines])
        return data(
            drop_files=make_drop_file_rows({"statements/card_plain/P/a.csv": text})
        )

    jobs.import_statements(spark, make_data_dir("2024-01-02,CAFE,3"), work_dir)
    with watching_writes() as writes:
        lines_df = jobs.import_statements(
            spark, make_data_dir(*["2024-01-02,CAFE,3"] * 2), work_dir
        )
    assert values(lines_df, "txn_id") == [
        (f"2024-01-02~3.00~CAFE~P_{n}",) for n in (1, 2)
    ]
    assert writes.shuffles_of("content") == 1
