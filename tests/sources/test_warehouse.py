from pathlib import Path

import pytest

from hearthbook.sources.warehouse import PREVIOUS_BACKUP, Warehouse
from hearthbook.tables import TRAINING_LABELS as TABLE
from tests.support import values


@pytest.fixture
def books(spark, data, work_dir):
    return Warehouse(
        spark, data(training_labels=[{"txn_id": "a", "txn_cat": "given"}]), work_dir
    )


def rows(warehouse, label, *txn_ids):
    quoted_ids = ", ".join(f"'{txn_id}'" for txn_id in txn_ids)
    return warehouse.spark.sql(
        f"SELECT explode(array({quoted_ids})) AS txn_id, '{label}' AS txn_cat"
    )


def read_txn_categories(warehouse, backup=None):
    return values(warehouse.read(TABLE, backup), "txn_id", "txn_cat")


def test_insert_new_preserves_existing_rows_and_is_idempotent(books):
    assert values(books.insert_new(TABLE, rows(books, "new", "a", "b")), "txn_id") == [
        ("b",)
    ]
    assert read_txn_categories(books, PREVIOUS_BACKUP) == [("a", "given")]
    assert books.insert_new(TABLE, rows(books, "again", "a", "b")).isEmpty()
    assert read_txn_categories(books) == [("a", "given"), ("b", "new")]
    assert len(books.folders(TABLE.name)) == 2


def test_writes_are_isolated_by_work_dir(spark, books):
    books.replace(TABLE, rows(books, "new", "b"))
    assert read_txn_categories(Warehouse(spark, books.data_dir, books.work_dir)) == [
        ("b", "new")
    ]
    assert read_txn_categories(Warehouse(spark, books.data_dir)) == [("a", "given")]


def test_named_backup_can_be_overwritten_and_restored(books):
    books.replace(TABLE, rows(books, "one", "b"), "first")
    books.replace(TABLE, rows(books, "two", "b"), "second")
    books.replace(TABLE, rows(books, "three", "b"), "second")
    assert read_txn_categories(books, "first") == [("a", "given")]
    assert read_txn_categories(books, "second") == [("b", "two")]
    books.restore(TABLE, "first")
    assert (
        read_txn_categories(books),
        read_txn_categories(books, PREVIOUS_BACKUP),
    ) == ([("a", "given")], [("b", "three")])
    with pytest.raises(KeyError, match="no backup"):
        books.restore(TABLE, "third")


def test_seq_is_not_reused_after_delete_or_restore(books):
    seqs = [1]
    for txn_id in "bc":
        books.replace(TABLE, books.read(TABLE).limit(0))
        seqs.append(
            books.append(TABLE, rows(books, "new", txn_id), "empty").first().seq
        )
    books.restore(TABLE, "empty")
    seqs.append(books.append(TABLE, rows(books, "new", "b")).first().seq)
    assert seqs == sorted(set(seqs))


def test_append_runs_at_most_one_spark_job(spark, books):
    spark.sparkContext.setJobGroup("append", "")
    books.append(
        TABLE, spark.range(5, 9).selectExpr("id AS seq", "string(id) AS txn_id")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("append")) <= 1
    assert len(read_txn_categories(books)) == 5


def test_failed_write_leaves_table_unchanged(spark, books):
    failing_df = spark.range(800).selectExpr(
        "if(id = 799, raise_error('lost'), string(id)) AS txn_id"
    )
    with pytest.raises(Exception, match="lost"):
        books.replace(TABLE, failing_df)
    assert read_txn_categories(books) == [("a", "given")]


def test_missing_table_reads_empty_but_corrupt_file_or_missing_data_dir_raises(
    spark, books
):
    missing_df = books.read(TABLE.named("missing"))
    assert missing_df.isEmpty() and missing_df.dtypes == books.read(TABLE).dtypes

    source_path = Path(books.folders(TABLE.name)[0])
    source_path.write_text("damaged on purpose for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        books.insert_new(TABLE, rows(books, "new", "b"))
    assert not books.has_written(TABLE) and source_path.read_text().startswith(
        "damaged"
    )
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{books.data_dir}/mistyped")
