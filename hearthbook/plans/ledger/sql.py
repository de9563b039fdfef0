"""DuckDB SQL equivalents of the ledger job outputs."""

from hearthbook.sources.sql import OWNED_PARENTS, first_per_id_sql, substitute_tables

NEW_LEDGER_ROWS = f"""
SELECT txn_id, account_id, txn_name, txn_date, txn_amount, account_name_parent, account_name,
       '' AS txn_cat, false AS txn_cat_flag
FROM {first_per_id_sql("raw_txns")} JOIN account_info USING (account_id)
WHERE txn_id NOT IN (SELECT txn_id FROM ledger_txns)
"""

LATEST_EDITS = """
SELECT * FROM sheet_edits QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq DESC) = 1
"""

CORRECTED_LEDGER = f"""
SELECT l.seq, txn_id, account_id, l.txn_name, coalesce(e.txn_date, l.txn_date) AS txn_date,
       coalesce(e.txn_amount, l.txn_amount) AS txn_amount, l.account_name_parent, account_name,
       coalesce(e.txn_cat, l.txn_cat) AS txn_cat,
       coalesce(e.txn_cat_flag, l.txn_cat_flag) AS txn_cat_flag,
       e.txn_date IS NOT NULL AND e.txn_date IS DISTINCT FROM l.txn_date
       OR e.txn_amount IS NOT NULL AND e.txn_amount IS DISTINCT FROM l.txn_amount
       OR e.txn_cat IS NOT NULL AND e.txn_cat != l.txn_cat
       OR e.txn_cat_flag IS NOT NULL AND e.txn_cat_flag != l.txn_cat_flag AS changed
FROM ledger_txns l LEFT JOIN ({LATEST_EDITS}) e USING (txn_id)
"""

SNAPSHOT_SUMMARIES = f"""
WITH built AS MATERIALIZED (FROM ledger_txns UNION ALL BY NAME FROM ({NEW_LEDGER_ROWS}))
SELECT snapshot_label, account_name_parent, count(*) AS row_count,
       count(*) FILTER (txn_cat = '' AND NOT txn_cat_flag) AS unlabelled_rows,
       count(*) FILTER (txn_cat_flag) AS confirmed_rows,
       coalesce(sum(txn_amount), 0)::DECIMAL(28,2) AS total_amount
FROM (SELECT 'before_build' AS snapshot_label, * FROM ledger_txns
      UNION ALL BY NAME SELECT 'before_edits' AS snapshot_label, * FROM built
      UNION ALL BY NAME SELECT 'before_predict' AS snapshot_label, *
                        FROM {substitute_tables(CORRECTED_LEDGER, ledger_txns="built")})
WHERE account_name_parent IS NOT NULL GROUP BY ALL
"""

JOURNAL_POSTINGS = f"""
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY owner_name ORDER BY txn_date, seq) AS entry_no
    FROM {first_per_id_sql("ledger_txns")} JOIN ({OWNED_PARENTS}) USING (account_name_parent)
    LEFT JOIN (SELECT account_id, account_type FROM account_info) USING (account_id)
    WHERE txn_date IS NOT NULL AND txn_amount IS NOT NULL
)
SELECT txn_id, 'account' AS side, owner_name, entry_no, txn_date, txn_name,
       if(account_type = 'credit', 'Liabilities', 'Assets') AS book_type,
       account_id AS book_account, -txn_amount AS amount
FROM entries
UNION ALL
SELECT txn_id, 'category', owner_name, entry_no, txn_date, txn_name,
       CASE txn_cat WHEN 'Income' THEN 'Income' WHEN 'Transfer' THEN 'Equity' ELSE 'Expenses' END,
       coalesce(nullif(txn_cat, ''), 'No Category'), txn_amount
FROM entries
"""

UNPOSTED_TXNS = f"""
SELECT txn_id, account_id, txn_name, txn_date, txn_amount, create_dt,
       CASE WHEN account_id IS NULL THEN 'account_id'
            WHEN account_id IN (SELECT account_id FROM account_info) THEN 'build'
            ELSE 'account' END AS waiting_for
FROM {first_per_id_sql("raw_txns")} ANTI JOIN ledger_txns USING (txn_id)
"""
