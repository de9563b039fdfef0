"""DuckDB SQL equivalents of the ingest job outputs."""

from hearthbook.plans.ingest.named import ACCOUNT_FILE, TXN_FILE
from hearthbook.plans.ledger.sql import NEW_LEDGER_ROWS
from hearthbook.sources.sql import (
    ENABLED_SOURCES,
    ENTRIES,
    ITEMS,
    RESPONSES,
    calendar_date,
    field,
    plain_decimal,
    substitute_tables,
    records_by_path_sql,
)

VALID_ITEMS = f"""
SELECT * FROM ({ITEMS})
WHERE source_name IN ({ENABLED_SOURCES})
  AND txn_id IS NOT NULL AND txn_date BETWEEN window_start AND window_end
  AND fetch_id NOT IN (SELECT fetch_id FROM ({RESPONSES}) WHERE failed
                       AND feed_kind = 'transactions' AND source_name IN ({ENABLED_SOURCES}))
"""

UNSEEN_ITEMS = f"""
SELECT * FROM ({VALID_ITEMS}) WHERE NOT pending AND txn_id NOT IN (SELECT txn_id FROM raw_txns)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY fetch_id, page_no DESC, position DESC) = 1
"""

NEW_FEED_TXNS = f"""
SELECT txn_id, account_id, txn_date, txn_name, entry ->> '$.merchant_name' AS merchant_name,
       txn_amount, entry ->> '$.personal_finance_category.primary' AS feed_cat,
       entry ->> '$.personal_finance_category.detailed' AS feed_cat_detail,
       fetched_on AS create_dt, entry::VARCHAR AS raw_data, NULL::DATE AS archive_dt,
       true AS is_current
FROM ({UNSEEN_ITEMS})
"""

FEED_ACCOUNTS = f"""
SELECT *, entry ->> '$.account_id' AS account_id FROM ({ENTRIES})
WHERE feed_kind = 'accounts' AND source_name IN ({ENABLED_SOURCES}) AND account_id IS NOT NULL
"""

NEW_FEED_ACCOUNTS = f"""
SELECT account_id, entry ->> '$.name' AS account_name, source_name AS account_name_parent,
       entry ->> '$.official_name' AS account_name_ofcl, entry ->> '$.type' AS account_type,
       entry ->> '$.subtype' AS account_subtype, entry ->> '$.mask' AS account_number
FROM ({FEED_ACCOUNTS}) ANTI JOIN account_info USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetch_id, page_no, position) = 1
"""

UNSEEN_SNAPSHOTS = f"""
SELECT account_id, bal_date, entry ->> '$.name' AS account_name,
       try_cast(entry ->> '$.balances.current' AS DECIMAL(18,2)) AS bal_current,
       try_cast(entry ->> '$.balances.available' AS DECIMAL(18,2)) AS bal_available,
       try_cast(entry ->> '$.balances.limit' AS DECIMAL(18,2)) AS bal_limit,
       entry ->> '$.balances.iso_currency_code' AS bal_currency_code,
       entry::VARCHAR AS raw_data, fetch_id
FROM (SELECT *, fetched_on AS bal_date FROM ({FEED_ACCOUNTS}))
ANTI JOIN raw_balances USING (account_id, bal_date)
QUALIFY row_number() OVER (PARTITION BY account_id, bal_date
                           ORDER BY fetch_id, page_no, position) = 1
"""

NEW_BALANCES = f"SELECT * EXCLUDE (fetch_id) FROM ({UNSEEN_SNAPSHOTS})"

SYNC_REPORT = f"""
WITH items AS MATERIALIZED (
    SELECT *, txn_id IN (SELECT txn_id FROM raw_txns) AS known,
           bool_or(NOT pending) OVER (PARTITION BY source_name, txn_id) AS ever_posted
    FROM ({VALID_ITEMS})
), counts AS (
    SELECT source_name,
           count(DISTINCT txn_id) FILTER (NOT pending) AS total_fetched,
           count(DISTINCT txn_id) FILTER (NOT pending AND NOT known) AS new_txns,
           count(DISTINCT txn_id) FILTER (NOT ever_posted AND NOT known) AS new_pending,
           count(DISTINCT account_id) FILTER (NOT pending) AS account_count
    FROM ({ENABLED_SOURCES}) LEFT JOIN items USING (source_name) GROUP BY source_name
), last_fetch AS (
    SELECT source_name, fetch_id AS last_fetch_id, min(error_code) AS last_error
    FROM ({RESPONSES}) GROUP BY source_name, fetch_id
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY source_name)
)
SELECT * FROM counts LEFT JOIN last_fetch USING (source_name)
"""

NEW_MANUAL_TXNS = rf"""
WITH valid AS (
    SELECT {field("txn_id")} AS txn_id, {field("account_id")} AS account_id,
           {calendar_date(field("txn_date"))} AS txn_date, {field("txn_name")} AS txn_name,
           {field("merchant_name")} AS merchant_name,
           {plain_decimal(field("txn_amount"))} AS txn_amount, {field("feed_cat")} AS feed_cat,
           {field("feed_cat_detail")} AS feed_cat_detail,
           {calendar_date(field("create_dt"))} AS create_dt, file_id, record_no
    FROM {records_by_path_sql(r"manual/txns/[^/]+\.csv")}
    WHERE txn_id IS NOT NULL
      AND (txn_date IS NULL) = ({field("txn_date")} IS NULL)
      AND (txn_amount IS NULL) = ({field("txn_amount")} IS NULL)
      AND (create_dt IS NULL) = ({field("create_dt")} IS NULL)
)
SELECT * EXCLUDE (file_id, record_no), NULL::DATE AS archive_dt, true AS is_current
FROM valid ANTI JOIN raw_txns USING (txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_id, record_no) = 1
"""

NEW_MANUAL_ACCOUNTS = rf"""
SELECT {field("account_id")} AS account_id, {field("account_name")} AS account_name,
       {field("account_name_parent")} AS account_name_parent,
       {field("account_name_ofcl")} AS account_name_ofcl, {field("account_type")} AS account_type,
       {field("account_subtype")} AS account_subtype, {field("account_number")} AS account_number
FROM {records_by_path_sql(r"manual/accounts/[^/]+\.csv")}
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_info)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_id, record_no) = 1
"""

IMPORTED_FROM_NAMED_FILES = f"""
WITH named AS MATERIALIZED (
    FROM drop_files WHERE file_path IN ('{ACCOUNT_FILE}', '{TXN_FILE}')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)
), new_accounts AS MATERIALIZED (FROM {substitute_tables(NEW_MANUAL_ACCOUNTS, drop_files="named")}),
   new_txns AS MATERIALIZED (FROM {substitute_tables(NEW_MANUAL_TXNS, drop_files="named")}),
   all_accounts AS (FROM account_info UNION ALL BY NAME FROM new_accounts),
   all_txns AS (FROM raw_txns UNION ALL BY NAME FROM new_txns)
SELECT *, CASE WHEN txn_id IN (SELECT txn_id FROM new_txns) THEN 'txn_file'
               WHEN account_id IN (SELECT account_id FROM new_accounts) THEN 'account_file'
               ELSE 'stored' END AS entered_by
FROM {substitute_tables(NEW_LEDGER_ROWS, account_info="all_accounts", raw_txns="all_txns")}
"""

LANDED_ROWS = """
SELECT DISTINCT * EXCLUDE (text), strlen(text) AS byte_count, sha256(text) AS text_digest
FROM (
    SELECT 'feed' AS kind, fetch_id AS delivery_id, feed_kind AS item_name, page_no AS item_no,
           fetched_at AS arrived_at, response_body AS text
    FROM feed_responses
    UNION ALL SELECT 'file', file_id, file_path, 0, landed_at, file_text FROM drop_files
    UNION ALL SELECT 'tab', pull_id, tab_name, row_no, pulled_at,
                     coalesce(array_to_string([coalesce(cell, '') FOR cell IN cells], '|'), '')
              FROM review_rows
)
"""
