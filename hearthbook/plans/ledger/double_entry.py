"""Export the ledger as double-entry journals for plain-text accounting tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import deduplicate_by_txn_id
from hearthbook.operators.ordered import assign_slices, number_rows
from hearthbook.session import run_concurrently, materialise, get_parallelism, tidy
from hearthbook.sources.accounts import PARENT, get_listed_parents
from hearthbook.sources.sheets import encode_tab_name
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import ACCOUNT_INFO, ACCOUNT_REF, LEDGER

_ENTRY_ORDER = ["txn_date", "seq"]

_REJECT_REASON = """CASE WHEN owner_name IS NULL THEN 'missing_owner'
    WHEN txn_date IS NULL THEN 'missing_date' WHEN txn_amount IS NULL THEN 'missing_amount' END"""

_POSTINGS = """array(
    struct(
        'account' AS side,
        if(account_type = 'credit', 'Liabilities', 'Assets') AS book_type,
        account_id AS book_account,
        -txn_amount AS amount),
    struct(
        'category' AS side,
        decode(txn_cat, 'Income', 'Income', 'Transfer', 'Equity', 'Expenses') AS book_type,
        if(txn_cat = '', 'No Category', txn_cat) AS book_account,
        txn_amount AS amount))"""


@tidy
def export_journal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one double-entry journal per owner, and return the two postings of each entry.

    Each entry moves a transaction's amount from its account to its category, so its postings sum
    to zero. Files under ``journals/owner=<name>`` list entries by date when read in filename
    order. Rows missing an owner, date or amount are quarantined.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    owners = get_listed_parents(warehouse.read(ACCOUNT_REF)).select(
        PARENT, "owner_name"
    )
    account_types = warehouse.read(ACCOUNT_INFO).select("account_id", "account_type")
    owner_txns = lookup_join(
        deduplicate_by_txn_id(warehouse.read(LEDGER)), owners, PARENT, "left"
    )
    txns = materialise(lookup_join(owner_txns, account_types, "account_id", "left"))
    txns = txns.withColumn("reason", F.expr(_REJECT_REASON))
    parallelism = get_parallelism(spark)
    entries = assign_slices(
        txns.filter("reason IS NULL"), ["owner_name"], _ENTRY_ORDER, parallelism
    )
    journals = (
        entries.repartitionById(parallelism, "_slice")
        .withColumn("owner", encode_tab_name("owner_name"))
        .sortWithinPartitions("owner", *_ENTRY_ORDER)
        .select(_format_entry(), "owner")
    )
    run_concurrently(
        spark,
        lambda: warehouse.publish("journals", journals.write.partitionBy("owner").text),
        lambda: warehouse.quarantine(
            "journal_rows", txns.filter("reason IS NOT NULL"), LEDGER.key
        ),
    )
    return (
        number_rows(entries, ["owner_name"], _ENTRY_ORDER, "entry_no")
        .selectExpr("*", f"inline({_POSTINGS})")
        .select(
            "txn_id",
            "side",
            "owner_name",
            "entry_no",
            "txn_date",
            "txn_name",
            "book_type",
            "book_account",
            "amount",
        )
    )


def _format_entry() -> Column:
    def format_posting(posting: Column) -> Column:
        account_name = F.regexp_replace(
            posting.book_account, r"[^\p{L}\p{M}\p{N}_]+", "-"
        )
        qualified_name = F.concat_ws(":", posting.book_type, account_name)
        return F.format_string(
            "  %s  %s\n", qualified_name, posting.amount.cast("string")
        )

    header = F.format_string(
        "%s * %s\n  ; txn_id: %s\n",
        F.col("txn_date").cast("string"),
        _json_quote("txn_name"),
        _json_quote("txn_id"),
    )
    return F.concat_ws("", header, F.transform(F.expr(_POSTINGS), format_posting))


def _json_quote(col_name: str) -> Column:
    """Encode a column as a JSON string literal, escaping embedded quotes and line breaks."""
    json_array = F.to_json(F.array(F.coalesce(col_name, F.lit(""))))
    return F.substring(json_array, 2, F.length(json_array) - 2)
