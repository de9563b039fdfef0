"""Tests that incoming IDs are joined to the bucketed key index without shuffling the index."""

from pathlib import Path

import pytest

from hearthbook.sources.stored_keys import filter_new_keys, load_key_index
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, RAW_TXNS
from tests.support import get_executed_plan, values


@pytest.fixture
def books(spark, data, tmp_path, as_on_a_cluster):
    rows = [{"txn_id": f"t{n % 300}"} for n in range(400)]
    return Warehouse(
        spark, data(raw_txns=rows, ledger_txns=rows[:297]), tmp_path / "it's é 5%"
    )


def ids(warehouse, start, stop):
    return warehouse.spark.range(start, stop).selectExpr("'t' || id AS txn_id")


def test_only_incoming_side_is_shuffled(books, configure):
    load_key_index(books, RAW_TXNS)
    configure({"spark.sql.shuffle.partitions": "13"})
    new_keys_df = filter_new_keys(books, RAW_TXNS, ids(books, 298, 302))
    assert values(new_keys_df) == [("t300",), ("t301",)]
    plan = get_executed_plan(new_keys_df)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert not books.spark.catalog.listTables(pattern="hearthbook*")


def test_key_indexes_join_without_shuffle(books):
    missing_df = load_key_index(books, RAW_TXNS).join(
        load_key_index(books, LEDGER), "txn_id", "left_anti"
    )
    assert values(missing_df) == [("t297",), ("t298",), ("t299",)]
    assert "Exchange" not in get_executed_plan(missing_df)


def test_key_index_updates_incrementally_and_reflects_restore(books):
    def list_index_files():
        return set(Path(books.work_dir, "keys").rglob("*.parquet"))

    initial_files = set(load_key_index(books, RAW_TXNS).inputFiles())
    written_files = list_index_files()
    assert (
        load_key_index(books, RAW_TXNS).count() == 300
        and list_index_files() == written_files
    )

    books.append(RAW_TXNS, ids(books, 300, 301), "monday")
    updated_df = load_key_index(books, RAW_TXNS)
    assert (
        updated_df.count() == 301
        and len(set(updated_df.inputFiles()) - initial_files) == 1
    )

    books.restore(RAW_TXNS, "monday")
    assert values(filter_new_keys(books, RAW_TXNS, ids(books, 299, 301))) == [("t300",)]
