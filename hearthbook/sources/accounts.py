"""The account hierarchy: an owner has parents (bank links or statements), a parent has accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthbook.operators.joins import salted_lookup_join
from hearthbook.operators.keyed import first_per_key

PARENT = "account_name_parent"

# Substring that identifies the IDs of manually created accounts.
MANUAL_ACCOUNT_MARKER = "MANUAL_"


def join_on_account(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on an account or parent key, with salting because these keys can be heavily skewed."""
    salt_columns = [
        column for column in ("seq", "txn_id", "bal_date") if column in df.columns
    ]
    return salted_lookup_join(df, lookup_df, on, how, spread_by=salt_columns[:1])


def with_parent(df: DataFrame, accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the parent and ``extra_columns`` from ``accounts``, dropping rows with no parent."""
    parent_lookup = accounts.filter(f"{PARENT} IS NOT NULL").select(
        "account_id", PARENT, *extra_columns
    )
    return join_on_account(df, parent_lookup, "account_id")


def get_listed_parents(account_ref: DataFrame) -> DataFrame:
    """Return each parent's owner and balance type from its first row in ``account_ref``."""
    parents = first_per_key(
        account_ref.filter(f"{PARENT} IS NOT NULL"), [PARENT], ["seq"]
    )
    return parents.select(PARENT, "owner_name", "balance_type")


def with_owner(df: DataFrame, account_ref: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the owner and ``extra_columns`` from ``account_ref``, dropping rows with no owner."""
    owner_lookup = get_listed_parents(account_ref).filter("owner_name IS NOT NULL")
    return join_on_account(
        df, owner_lookup.select(PARENT, "owner_name", *extra_columns), PARENT
    )


def with_review_tab(df: DataFrame, account_ref: DataFrame) -> DataFrame:
    """Add ``tab_name``, repeating each row once per review tab that includes its parent."""
    routes = account_ref.filter("account_txns_include AND account_sheet IS NOT NULL")
    tabs = routes.selectExpr(PARENT, "account_sheet AS tab_name").distinct()
    return join_on_account(df, tabs, PARENT)
