"""Persist the q-gram index of the training set so that prediction jobs do not rebuild it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthbook.operators.neighbours import ENTRY_TYPES, GramIndex, build_index_entries
from hearthbook.sources.progress import ConsumerProgress
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import TRAINING_LABELS, Table

NEIGHBOUR_COUNT = 10


def label_index(warehouse: Warehouse, k: int = NEIGHBOUR_COUNT) -> GramIndex:
    """Sync the saved index for ``k`` neighbours with the training set and return it.

    Labels added since the last call are appended without reading earlier training rows. The index
    is rebuilt only if the training set was replaced, e.g. by relabelling or a year rollover.
    """
    table = get_index_table(k)
    progress = ConsumerProgress(warehouse, table.name, TRAINING_LABELS)
    if progress.is_due():
        examples_df = as_examples(progress.new_rows())
        with progress.taking():
            if progress.starts_over:
                warehouse.replace(table, build_index_entries(examples_df, k))
            else:
                warehouse.append(
                    table, GramIndex(warehouse.read(table), k).additions(examples_df)
                )
    return GramIndex(warehouse.read(table), k)


def get_index_table(k: int = NEIGHBOUR_COUNT) -> Table:
    """Return the table that stores the index for ``k`` neighbours."""
    return Table(f"label_index/nearest_{k}", ENTRY_TYPES)


def as_examples(training_df: DataFrame) -> DataFrame:
    """Project training rows to the example schema used by the neighbour search."""
    return training_df.selectExpr("txn_name AS text", "seq", "txn_cat AS label")
