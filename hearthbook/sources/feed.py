"""Parse raw bank-feed responses into rows.

A fetch is one sync of one source: an accounts response followed by pages of transactions. A
response counts as failed unless its body is a JSON object with an array keyed by its feed kind.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.json_text import document_field, with_json_document
from hearthbook.functions.parsing import parse_iso_date, utc_date
from hearthbook.operators.joins import lookup_join
from hearthbook.period import check_period
from hearthbook.tables import FEED_RESPONSES, MONEY_TYPE

ACCOUNTS = "accounts"
TRANSACTIONS = "transactions"

# Non-retryable feed error codes.
NO_ACCOUNTS = "NO_ACCOUNTS"
LOGIN_REQUIRED = "ITEM_LOGIN_REQUIRED"

# A rejected entry is identified by its position; a rejected response has position -1.
REJECT_KEY = (*FEED_RESPONSES.key, "position")

# Entry schemas. Leaf fields are read as strings so one malformed field does not affect the others.
_TRANSACTION_SCHEMA = """STRUCT<
    transaction_id: STRING, account_id: STRING, date: STRING, name: STRING, merchant_name: STRING,
    amount: STRING, pending: STRING, pending_transaction_id: STRING,
    personal_finance_category: STRUCT<primary: STRING, detailed: STRING>>"""
_ACCOUNT_SCHEMA = """STRUCT<
    account_id: STRING, name: STRING, official_name: STRING, type: STRING, subtype: STRING,
    mask: STRING,
    balances: STRUCT<current: STRING, available: STRING, limit: STRING, iso_currency_code: STRING>>
"""


def get_enabled_sources(sources: DataFrame) -> DataFrame:
    """Return the names of sources that are linked and not disabled."""
    return sources.filter("is_linked AND is_disabled IS NOT TRUE").select("source_name")


def filter_enabled_responses(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep only responses from enabled sources."""
    return lookup_join(
        responses, get_enabled_sources(sources), "source_name", "left_semi"
    )


def clip_date_windows(
    responses: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Clip each response's date window to the optional ``start`` and ``end`` bounds."""
    check_period(start or date.min, end or date.max)
    window_start = F.col("window_start")
    window_end = F.col("window_end")
    return responses.withColumns(
        {
            "window_start": F.when(window_start < F.lit(start), F.lit(start)).otherwise(
                window_start
            ),
            "window_end": F.when(window_end > F.lit(end), F.lit(end)).otherwise(
                window_end
            ),
        }
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``entries``, ``failed``, ``announced`` total and ``error_code``."""
    entries = F.when(
        F.col("feed_kind") == ACCOUNTS,
        document_field("body", f"$.{ACCOUNTS}", "ARRAY<VARIANT>"),
    ).otherwise(document_field("body", f"$.{TRANSACTIONS}", "ARRAY<VARIANT>"))
    return (
        with_json_document(responses, "response_body", "body")
        .withColumns(
            {
                "entries": entries,
                "announced": document_field("body", "$.total_transactions", "BIGINT"),
                "error_code": document_field("body", "$.error_code"),
                "fetched_on": utc_date("fetched_at"),
            }
        )
        .withColumn("failed", F.isnull("entries"))
        .drop("body")
    )


def parse_transaction_items(responses: DataFrame) -> DataFrame:
    """Explode transaction pages into one row per item, including pending items.

    A failed or empty page produces one row with a null ``position``.
    """
    items = _entries(responses, TRANSACTIONS, _TRANSACTION_SCHEMA).selectExpr(
        "* EXCEPT (field)",
        "field.transaction_id AS txn_id",
        "field.account_id",
        "field.date AS txn_date",
        "field.name AS txn_name",
        "field.merchant_name",
        f"try_cast(field.amount AS {MONEY_TYPE}) AS txn_amount",
        "field.pending <=> 'true' AS pending",
        "field.pending_transaction_id AS pending_id",
        "field.personal_finance_category.primary AS feed_cat",
        "field.personal_finance_category.detailed AS feed_cat_detail",
    )
    return items.withColumn("txn_date", parse_iso_date(F.col("txn_date")))


def parse_account_entries(responses: DataFrame) -> DataFrame:
    """Explode accounts responses into one row per account, with its balances.

    A failed or empty response produces one row with a null ``position``.
    """
    return _entries(responses, ACCOUNTS, _ACCOUNT_SCHEMA).selectExpr(
        "* EXCEPT (field)",
        "field.account_id",
        "field.name AS account_name",
        "field.official_name AS account_name_ofcl",
        "field.type AS account_type",
        "field.subtype AS account_subtype",
        "field.mask AS account_number",
        f"try_cast(field.balances.current AS {MONEY_TYPE}) AS bal_current",
        f"try_cast(field.balances.available AS {MONEY_TYPE}) AS bal_available",
        f"try_cast(field.balances.limit AS {MONEY_TYPE}) AS bal_limit",
        "field.balances.iso_currency_code AS bal_currency_code",
    )


def get_rejected_entries(entries: DataFrame, id_column: str) -> DataFrame:
    """Return failed responses and entries missing an id, with the reject reason and content."""
    return entries.filter(
        f"failed OR (position IS NOT NULL AND {id_column} IS NULL)"
    ).selectExpr(
        *FEED_RESPONSES.key,
        "coalesce(position, -1) AS position",
        "source_name",
        "if(failed, coalesce(error_code, 'unreadable'), 'missing_id') AS reason",
        "if(failed, failed_body, to_json(entry)) AS content",
    )


def latest_in_fetch_order() -> list[Column]:
    """Return the latest-first sort order within a fetch, for deduplicating overlapping pages."""
    return [F.desc("page_no"), F.desc("position")]


def _entries(responses: DataFrame, kind: str, schema: str) -> DataFrame:
    # Parse before the explode so that downstream filters do not re-parse each entry.
    parse_expr = f"transform(entries, entry -> (entry AS entry, try_cast(entry AS {schema}) AS field))"
    return (
        parse_responses(responses.filter(F.col("feed_kind") == kind))
        .selectExpr(
            "* EXCEPT (response_body)", "if(failed, response_body, NULL) AS failed_body"
        )
        .selectExpr(
            "* EXCEPT (entries)",
            f"posexplode_outer({parse_expr}) AS (position, element)",
        )
        .selectExpr("* EXCEPT (element)", "element.*")
    )
