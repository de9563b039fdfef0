"""DuckDB reference queries for the output of the review jobs."""

from hearthbook.plans.ledger.sql import CORRECTED_LEDGER, LATEST_EDITS
from hearthbook.sources.sql import GRID_ROWS, KEYED_GRID_ROWS, TAB_ROUTES, plain_decimal

EDITS_WITH_PULL = rf"""
WITH pulled AS MATERIALIZED (
    SELECT key_cell AS txn_id,
           DATE '1899-12-30' + try_cast(regexp_extract(date_cell, '^\d{{1,6}}$') AS INT)
               AS txn_date,
           {plain_decimal("amount_cell")} AS txn_amount, name_cell AS txn_name,
           parent_cell AS account_name_parent, category_cell AS txn_cat,
           CASE flag_cell WHEN 'True' THEN true WHEN 'False' THEN false END AS txn_cat_flag, pull_id
    FROM ({KEYED_GRID_ROWS})
    QUALIFY row_number() OVER (PARTITION BY key_cell ORDER BY pull_id DESC, row_no DESC) = 1
)
FROM pulled
UNION ALL BY NAME SELECT * EXCLUDE (seq) FROM ({LATEST_EDITS}) ANTI JOIN pulled USING (txn_id)
"""

MERGED_EDITS = f"""
SELECT * EXCLUDE (pull_id), pull_id IS NOT NULL AS pulled FROM ({EDITS_WITH_PULL})
"""

REVIEW_TABS = f"""
SELECT tab_name,
       row_number() OVER (PARTITION BY tab_name
                          ORDER BY txn_date DESC NULLS LAST, txn_id, seq) AS row_no,
       txn_date, txn_amount, txn_name, account_name_parent, txn_cat, txn_cat_flag, txn_id
FROM ledger_txns JOIN ({TAB_ROUTES}) USING (account_name_parent)
"""

REVIEW_BACKLOG = f"""
SELECT tab_name, count(*) FILTER (txn_cat_flag) AS confirmed_rows,
       count(*) FILTER (NOT txn_cat_flag AND txn_cat = '') AS unlabelled_rows,
       count(*) FILTER (NOT txn_cat_flag AND txn_cat != '') AS guessed_rows,
       coalesce(sum(abs(txn_amount)) FILTER (NOT txn_cat_flag), 0)::DECIMAL(28,2) AS open_amount,
       min(txn_date) FILTER (NOT txn_cat_flag) AS oldest_open
FROM ({CORRECTED_LEDGER}) JOIN ({TAB_ROUTES}) USING (account_name_parent) GROUP BY tab_name
"""

GRID_PROBLEMS = rf"""
WITH below AS MATERIALIZED ({GRID_ROWS}), wide AS (FROM below WHERE len(cells) = 7)
SELECT pull_id, row_no, 'cell_count' AS problem, tab_name, NULL::VARCHAR AS cell_text
FROM below WHERE len(cells) NOT IN (0, 7)
UNION ALL
SELECT pull_id, row_no, 'blank_key', tab_name, key_cell FROM wide
WHERE list_contains(header, 'Key') AND coalesce(trim(key_cell, ' '), '') = ''
UNION ALL
SELECT pull_id, row_no, 'repeated_key', tab_name, key_cell FROM wide WHERE trim(key_cell, ' ') != ''
QUALIFY row_no < max(row_no) OVER (PARTITION BY pull_id, key_cell)
UNION ALL
SELECT pull_id, row_no, 'bad_date', tab_name, date_cell FROM wide
WHERE list_contains(header, 'Date') AND regexp_full_match(date_cell, '\d{{1,6}}') IS NOT TRUE
UNION ALL
SELECT pull_id, row_no, 'bad_amount', tab_name, amount_cell FROM wide
WHERE list_contains(header, 'Amount') AND ({plain_decimal("amount_cell")}) IS NULL
UNION ALL
SELECT pull_id, row_no, 'bad_flag', tab_name, flag_cell FROM wide
WHERE list_contains(header, 'Complete') AND (flag_cell IN ('True', 'False')) IS NOT TRUE
"""

CELL_CHANGES = f"""
WITH states AS (
    FROM ({KEYED_GRID_ROWS})
    QUALIFY row_number() OVER (PARTITION BY pull_id, key_cell ORDER BY row_no DESC) = 1
), audited AS (
    SELECT key_cell AS txn_id, pull_id, pulled_at,
           unnest(['Date', 'Amount', 'Category', 'Complete']) AS field_name,
           unnest([date_cell, amount_cell, category_cell, flag_cell]) AS new_value
    FROM states
)
SELECT txn_id, pull_id, field_name, lag(new_value) OVER pulls AS old_value, new_value, pulled_at
FROM audited WINDOW pulls AS (PARTITION BY txn_id, field_name ORDER BY pull_id)
QUALIFY row_number() OVER pulls > 1 AND old_value IS DISTINCT FROM new_value
"""

CHANGED_TABS = f"""
SELECT tab_name, count(*) AS row_count, bool_or(changed) AS rewritten
FROM ({CORRECTED_LEDGER}) JOIN ({TAB_ROUTES}) USING (account_name_parent) GROUP BY tab_name
"""
