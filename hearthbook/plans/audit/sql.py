"""DuckDB reference queries for the audit jobs."""

from hearthbook.plans.statements.sql import STATEMENT_PATH
from hearthbook.sources.sql import (
    CSV_FILES,
    CSV_RECORDS,
    ITEMS,
    RESPONSES,
    calendar_date,
    field,
    first_per_id_sql,
    plain_decimal,
)

FEED_ERRORS = f"""
WITH responses AS MATERIALIZED ({RESPONSES}), good AS (
    SELECT source_name, fetch_id FROM responses GROUP BY ALL HAVING NOT bool_or(failed)
)
SELECT fetch_id, feed_kind, page_no, source_name, error_code,
       CASE WHEN error_code = 'NO_ACCOUNTS' THEN 'no_accounts'
            WHEN error_code = 'ITEM_LOGIN_REQUIRED' THEN 'login_needed'
            WHEN error_code IS NOT NULL THEN 'unknown' ELSE 'unreadable' END AS error_class,
       EXISTS (FROM good WHERE good.source_name = r.source_name AND good.fetch_id > r.fetch_id)
           AS recovered
FROM responses r WHERE failed
"""

FETCH_COMPLETENESS = f"""
SELECT fetch_id, page_count, failed_pages, announced, coalesce(items, 0) AS item_count,
       coalesce(ids, 0) AS distinct_ids,
       coalesce(failed_pages = 0 AND distinct_ids >= announced, false) AS is_complete
FROM (SELECT fetch_id, count(*) AS page_count, count(*) FILTER (failed) AS failed_pages,
             max(announced) FILTER (NOT failed) AS announced
      FROM ({RESPONSES}) WHERE feed_kind = 'transactions' GROUP BY fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS items, count(DISTINCT txn_id) AS ids
           FROM ({ITEMS}) GROUP BY fetch_id) USING (fetch_id)
"""

WITHDRAWN_TXNS = f"""
WITH items AS MATERIALIZED ({ITEMS}), latest AS (
    SELECT account_id, max(fetch_id) AS fetch_id
    FROM items JOIN ({FETCH_COMPLETENESS}) USING (fetch_id) WHERE is_complete GROUP BY account_id
), first_pages AS (
    FROM ({RESPONSES}) WHERE feed_kind = 'transactions'
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page_no) = 1
)
SELECT seq, txn_id, account_id, txn_date, txn_amount, fetch_id, fetched_on AS archive_dt,
       false AS is_current
FROM raw_txns JOIN latest USING (account_id) JOIN first_pages USING (fetch_id)
ANTI JOIN items USING (fetch_id, txn_id)
WHERE raw_txns.is_current AND txn_date BETWEEN window_start AND window_end
  AND create_dt < fetched_on
"""

TXN_VERSIONS = f"""
WITH observations AS (
    FROM ({ITEMS}) WHERE txn_id IS NOT NULL AND NOT pending
    QUALIFY row_number() OVER (PARTITION BY txn_id, fetch_id
                               ORDER BY page_no DESC, position DESC) = 1
), changes AS (
    FROM observations WINDOW fetches AS (PARTITION BY txn_id ORDER BY fetch_id)
    QUALIFY row_number() OVER fetches = 1
         OR txn_date IS DISTINCT FROM lag(txn_date) OVER fetches
         OR txn_name IS DISTINCT FROM lag(txn_name) OVER fetches
         OR txn_amount IS DISTINCT FROM lag(txn_amount) OVER fetches
)
SELECT txn_id, (row_number() OVER versions)::INT AS version_no, txn_date, txn_name, txn_amount,
       fetch_id, fetched_on AS create_dt, lead(fetched_on) OVER versions AS archive_dt,
       archive_dt IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY txn_id ORDER BY fetch_id)
"""

SETTLEMENTS = f"""
WITH items AS MATERIALIZED (
    SELECT *, entry ->> '$.pending_transaction_id' AS settles,
           row_number() OVER (ORDER BY fetch_id, page_no, position) AS arrival
    FROM ({ITEMS}) WHERE txn_id IS NOT NULL
), held AS (
    FROM items WHERE pending QUALIFY arrival = min(arrival) OVER (PARTITION BY txn_id)
), posted AS (
    SELECT *, unnest([txn_id, settles]) AS charge FROM items WHERE NOT pending
)
SELECT h.txn_id AS pending_id, h.txn_amount AS pending_amount, h.fetched_on AS first_seen,
       p.txn_id AS posted_id, p.txn_amount AS posted_amount,
       (p.txn_amount::DECIMAL(28,2) - h.txn_amount)::DECIMAL(28,2) AS amount_change,
       (p.fetched_on - h.fetched_on)::INT AS days_to_post
FROM held h LEFT JOIN posted p ON charge = h.txn_id
QUALIFY row_number() OVER (PARTITION BY h.txn_id ORDER BY p.arrival) = 1
"""

TABLE_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
               non_null_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
              INTO NAME column_name VALUE non_null_count)"""
    for table in (
        "raw_txns",
        "account_info",
        "raw_balances",
        "ledger_txns",
        "sheet_edits",
        "training_labels",
    )
)

FIRST_TXNS = """
SELECT (row_number() OVER (ORDER BY seq))::INT AS row_no, seq, txn_id, account_id, txn_date,
       txn_name, txn_amount
FROM raw_txns QUALIFY row_no <= 5
"""

SERVICE_CHARGE_EDITS = (
    "SELECT * FROM sheet_edits WHERE txn_name = 'MONTHLY SERVICE CHARGE'"
)

ORPHANED_KEYS = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, {column} AS missing_value, count(*) AS row_count
        FROM {source} ANTI JOIN {target} USING ({column}) WHERE {column} IS NOT NULL GROUP BY 2"""
    for check, source, column, target in (
        ("txn_account", "raw_txns", "account_id", "account_info"),
        ("balance_account", "raw_balances", "account_id", "account_info"),
        ("edit_txn", "sheet_edits", "txn_id", "ledger_txns"),
        ("ledger_parent", "ledger_txns", "account_name_parent", "account_ref"),
        ("feed_source", "feed_responses", "source_name", "feed_sources"),
    )
)

LOAD_DELAYS = f"""
SELECT account_name_parent, n AS txn_count, late_count, delays[(n + 1) // 2] AS median_delay,
       delays[(99 * n + 99) // 100] AS p99_delay, delays[n] AS max_delay
FROM (SELECT account_name_parent, count(*) AS n, count(*) FILTER (delay > 30) AS late_count,
             list(delay ORDER BY delay) AS delays
      FROM (SELECT account_id, (create_dt - txn_date)::INT AS delay FROM {first_per_id_sql("raw_txns")})
      JOIN account_info USING (account_id)
      WHERE delay IS NOT NULL AND account_name_parent IS NOT NULL GROUP BY account_name_parent)
"""

EXACT_DISTINCT_COUNTS = """
SELECT coalesce(month, 'all') AS period_name, count(*) AS row_count,
       count(DISTINCT txn_id) AS distinct_ids, count(DISTINCT account_id) AS distinct_accounts,
       count(DISTINCT txn_name) AS distinct_names,
       count(DISTINCT merchant_name) AS distinct_merchants
FROM (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM raw_txns WHERE txn_date IS NOT NULL)
GROUP BY ROLLUP (month)
"""

FILE_AUDIT = f"""
SELECT file_id, file_path, coalesce(len(records[1]), 0)::INT AS column_count,
       len(records[2:]) AS record_count,
       len([record FOR record IN records IF len(record) != len(records[1])]) AS ragged_count,
       min(file_id) OVER (PARTITION BY string_split(file_path, '/')[:-2], file_text ORDER BY file_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS copy_of
FROM ({CSV_FILES}) JOIN drop_files USING (file_id, file_path) WHERE ends_with(file_path, '.csv')
"""


def _field_checks_sql(
    header: str, column: str, parse=None, required: bool = False
) -> str:
    null_check = (
        f"WHEN {field(header)} IS NULL THEN 'missing_{column}' " if required else ""
    )
    if not parse:
        return null_check
    parse_failed = f"{field(header)} IS NOT NULL AND ({parse(field(header))}) IS NULL"
    return f"{null_check}WHEN {parse_failed} THEN 'bad_{column}'"


REJECTED_RECORDS = rf"""
WITH checked AS (
    SELECT *, split_part(file_path, '/', 2) AS folder, CASE
        WHEN NOT full_width THEN 'field_count'
        WHEN file_path LIKE 'history/%' THEN NULL
        WHEN file_path LIKE 'income/%' THEN CASE
            {_field_checks_sql("txn_id", "txn_id", required=True)}
            {_field_checks_sql("txn_date", "txn_date", calendar_date, required=True)}
            {_field_checks_sql("txn_amount", "txn_amount", plain_decimal, required=True)} END
        WHEN file_path LIKE 'balances/%' THEN CASE
            {_field_checks_sql("date", "bal_date", calendar_date, required=True)}
            {_field_checks_sql("balance", "balance", plain_decimal, required=True)} END
        WHEN folder = 'accounts' THEN CASE {_field_checks_sql("account_id", "account_id", required=True)} END
        WHEN folder = 'txns' THEN CASE
            {_field_checks_sql("txn_id", "txn_id", required=True)}
            {_field_checks_sql("txn_date", "txn_date", calendar_date)}
            {_field_checks_sql("txn_amount", "txn_amount", plain_decimal)}
            {_field_checks_sql("create_dt", "create_dt", calendar_date)} END
        WHEN folder = 'card_posted' THEN CASE
            {_field_checks_sql("Transaction Date", "txn_date", calendar_date, required=True)}
            {_field_checks_sql("Amount", "amount", plain_decimal)} END
        {_field_checks_sql("Date", "txn_date", calendar_date, required=True)}
        WHEN folder = 'debit_credit' THEN CASE
            {_field_checks_sql("Debit", "amount", plain_decimal)}
            {_field_checks_sql("Credit", "credit", plain_decimal)} END
        {_field_checks_sql("Amount", "amount", plain_decimal)} END AS reason
    FROM ({CSV_RECORDS})
    WHERE regexp_full_match(file_path, '{STATEMENT_PATH}|balances/[^/]+/balance\.csv')
       OR regexp_full_match(file_path, '(income/[^/]+|manual/(txns|accounts))/[^/]+\.csv')
       OR regexp_full_match(file_path, 'history/[^/]+\.csv')
          AND file_id IN (SELECT max(file_id) FROM drop_files GROUP BY file_path)
)
SELECT file_id, file_path, reason, count(*) AS record_count, min(record_no)::INT AS first_record_no
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

HOT_KEYS = """
WITH keys AS (
    SELECT 'raw_txns' AS table_name, * FROM (SELECT txn_id, account_id, txn_name FROM raw_txns)
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (txn_id, account_id, txn_name))
    UNION ALL
    SELECT 'ledger_txns', *
    FROM (SELECT txn_id, account_id, account_name_parent, txn_name FROM ledger_txns)
    UNPIVOT INCLUDE NULLS (
        key_value FOR column_name IN (txn_id, account_id, account_name_parent, txn_name))
)
SELECT table_name, column_name, key_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM keys GROUP BY 1, 2, 3 QUALIFY share > 0.01
"""
