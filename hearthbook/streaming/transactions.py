"""Stream the raw transactions table, deduplicating on txn_id and keeping the first row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import total
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import (
    deduplicate_by_txn_id,
    last_seq,
    filter_by_incoming_keys,
)
from hearthbook.operators.places import (
    ROW_POSITION,
    flag_by_position,
    with_row_position,
)
from hearthbook.plans.categories.label_index import label_index
from hearthbook.plans.categories.predict import with_predictions
from hearthbook.plans.ledger.build import FROM_TRANSACTION, as_ledger_rows
from hearthbook.session import materialise
from hearthbook.sources.accounts import PARENT, join_on_account, with_parent
from hearthbook.sources.removals import RemovalTracker
from hearthbook.sources.stored_keys import filter_new_keys
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import follow
from hearthbook.tables import (
    ACCOUNT_INFO,
    LEDGER,
    RAW_TXNS,
    TOTAL_TYPE,
    ChangeSpec,
    Table,
)

_BEFORE_STREAM = "before_stream"

INCOMING_TXNS = RAW_TXNS.only("seq", *FROM_TRANSACTION)

# The first row per txn_id, with a seq that increases across micro-batches.
COUNTED_TXNS = RAW_TXNS.named("counted_txns").only(
    "seq", "txn_id", "account_id", "txn_date", "txn_amount"
)

# Transactions whose account is not known yet.
PENDING_TXNS = INCOMING_TXNS.named("waiting_txns")
UNCOUNTED_TXNS = COUNTED_TXNS.named("uncounted_txns")

# Each total's seq is the highest seq among the counted rows it includes.
DAILY_NET = Table(
    "daily_net",
    {
        PARENT: "STRING",
        "txn_date": "DATE",
        "txn_count": "BIGINT",
        "net_amount": TOTAL_TYPE,
        "seq": "BIGINT",
    },
    key=(PARENT, "txn_date"),
    changes=ChangeSpec((PARENT, "txn_date")),
)


def stream_categorise_txns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Categorise incoming transactions into the ledger; return rows added since the first run.

    A transaction with an unknown account stays pending until a later batch finds the account.
    """
    books = Warehouse(spark, data_dir, work_dir)
    is_streamed = build_streamed_rows_filter(books)
    follow(
        books,
        "ledger",
        INCOMING_TXNS,
        partial(categorise, books),
        files_per_batch,
        poll_every,
    )
    return books.read(LEDGER).filter(is_streamed).drop("seq")


def stream_daily_net(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain daily counts and net amounts per parent account, with no cutoff for late data.

    Each micro-batch records previously unseen ids and upserts only the totals that change.
    Rows deleted from the raw transactions are also removed from the totals.
    """
    books = Warehouse(spark, data_dir, work_dir)
    follow(
        books,
        "totals",
        INCOMING_TXNS,
        partial(add_to_totals, books),
        files_per_batch,
        poll_every,
    )
    return books.read(DAILY_NET).drop("seq")


def build_streamed_rows_filter(books: Warehouse) -> Column:
    """Return a predicate for ledger rows added after the first call with this work directory."""
    books.back_up_once(LEDGER, _BEFORE_STREAM)
    return F.col("seq") > last_seq(books.read(LEDGER, _BEFORE_STREAM))


def categorise(books: Warehouse, arrivals: DataFrame) -> None:
    """Categorise new and pending transactions with a known account and append them to the ledger.

    Pending ids deleted at the source are dropped. Ids deleted only from the ledger are reinserted.
    """
    if (removals := get_pending_ledger_removals(books)).is_due():
        _requeue_removed_txns(books, PENDING_TXNS, removals)
        removals.mark_taken()
    new_txns = _get_new_txns(books, LEDGER, arrivals, PENDING_TXNS)
    ledger_rows = as_ledger_rows(new_txns, books.read(ACCOUNT_INFO))
    books.append(
        LEDGER, with_predictions(ledger_rows, label_index(books)).drop("predicted")
    )
    books.replace(PENDING_TXNS, _join_accounts(books, new_txns, "left_anti"))


def get_pending_ledger_removals(books: Warehouse) -> RemovalTracker:
    """Return a tracker for the removals that :func:`categorise` has not yet processed."""
    return RemovalTracker(books, "ledger", [RAW_TXNS, LEDGER])


def add_to_totals(books: Warehouse, arrivals: DataFrame) -> None:
    """Add new and pending transactions with a known account to the daily totals.

    An id with a deleted row is retracted, then recounted from its first remaining row, if any.
    """
    if (removals := RemovalTracker(books, "totals", [RAW_TXNS])).is_due():
        _requeue_removed_txns(books, UNCOUNTED_TXNS, removals)
        unaffected_txns = books.read(COUNTED_TXNS).join(
            removals.ids(), "txn_id", "left_anti"
        )
        counted_txns = books.replace(COUNTED_TXNS, unaffected_txns)
        books.replace(
            DAILY_NET, _compute_daily_totals(counted_txns, books.read(ACCOUNT_INFO))
        )
        removals.mark_taken()
    new_txns = with_row_position(
        _get_new_txns(books, COUNTED_TXNS, arrivals, UNCOUNTED_TXNS)
    )
    new_txns = flag_by_position(
        new_txns, _join_accounts(books, new_txns, "left_anti"), "waits"
    ).drop(ROW_POSITION)
    books.append(COUNTED_TXNS, new_txns.filter("NOT waits").drop("seq", "waits"))
    books.replace(UNCOUNTED_TXNS, new_txns.filter("waits").drop("waits"))
    tables = (books.read(table) for table in (DAILY_NET, COUNTED_TXNS, ACCOUNT_INFO))
    books.amend(DAILY_NET, compute_updated_totals(*tables))


def compute_updated_totals(
    totals: DataFrame, counted_txns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the totals updated by ``counted_txns`` rows above the totals' seq high-water mark.

    This makes replays idempotent: a retried batch adds only what its first attempt did not.
    """
    high_water_mark = totals.agg(F.max("seq")).first()[0] or 0
    deltas = materialise(
        _compute_daily_totals(counted_txns.filter(f"seq > {high_water_mark}"), accounts)
    )
    return _aggregate_totals(
        filter_by_incoming_keys(totals, deltas, DAILY_NET.key).unionByName(deltas)
    )


def _get_new_txns(
    books: Warehouse, target: Table, arrivals: DataFrame, pending: Table
) -> DataFrame:
    """Return the first row for each incoming or pending txn_id not already in ``target``."""
    deduplicated = deduplicate_by_txn_id(
        arrivals.select(pending.columns).union(books.read(pending))
    )
    return materialise(filter_new_keys(books, target, deduplicated))


def _requeue_removed_txns(
    books: Warehouse, pending: Table, removals: RemovalTracker
) -> None:
    """Replace the pending row of each id in ``removals`` with its first remaining raw row, if any."""
    removed_ids = removals.ids()
    remaining = lookup_join(
        books.read(INCOMING_TXNS), removed_ids, "txn_id", "left_semi"
    )
    # Removals are logged before they are applied, so the table may still contain the row.
    remaining = deduplicate_by_txn_id(
        remaining.join(removals.rows_of(RAW_TXNS), "seq", "left_anti")
    )
    unaffected_txns = books.read(pending).join(removed_ids, "txn_id", "left_anti")
    books.replace(
        pending, unaffected_txns.unionByName(remaining.select(pending.columns))
    )


def _join_accounts(books: Warehouse, txns: DataFrame, how: str) -> DataFrame:
    return join_on_account(
        txns, books.read(ACCOUNT_INFO.only("account_id")), "account_id", how
    )


def _compute_daily_totals(counted_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    dated_txns = with_parent(counted_txns.filter("txn_date IS NOT NULL"), accounts)
    return _aggregate_totals(
        dated_txns.selectExpr("*", "1L AS txn_count", "txn_amount AS net_amount")
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAILY_NET.key).agg(
        F.expr("sum(txn_count) AS txn_count"),
        total("net_amount").alias("net_amount"),
        F.expr("max(seq) AS seq"),
    )
