"""DuckDB reference queries for the output of the statement jobs."""

from hearthbook.plans.ledger.sql import CORRECTED_LEDGER
from hearthbook.sources.sql import (
    KEYED_GRID_ROWS,
    OWNED_PARENTS,
    calendar_date,
    field,
    plain_decimal,
    records_by_path_sql,
)

STATEMENT_PATH = r"statements/(debit_credit|bank|card_detailed|card_plain|card_posted)/[^/]+/[^/]+\.csv"


def _amount_sql(heading: str) -> str:
    return plain_decimal(f"coalesce({field(heading)}, '0')")


STATEMENT_LINES = f"""
WITH records AS (
    SELECT split_part(file_path, '/', 2) AS layout,
           split_part(file_path, '/', 3) AS account_name_parent,
           if(layout = 'card_posted', {calendar_date(field("Transaction Date"))},
              {calendar_date(field("Date"))}) AS txn_date,
           if(layout = 'bank', {field("Original Description")}, {field("Description")}) AS txn_name,
           (CASE WHEN layout = 'debit_credit' THEN {_amount_sql("Debit")} + {_amount_sql("Credit")}
                 WHEN layout IN ('bank', 'card_posted') THEN -({_amount_sql("Amount")})
                 ELSE {_amount_sql("Amount")} END)::DECIMAL(18,2) AS txn_amount,
           CASE WHEN layout = 'bank' THEN {field("Description")}
                ELSE {field("Extended Details")} END AS addl_desc,
           {field("Category")} AS addl_cat, {field("Post Date")} AS addl_post_date,
           file_id, record_no
    FROM {records_by_path_sql(STATEMENT_PATH)}
), keyed AS (
    SELECT *, concat(txn_date, '~', txn_amount, '~', txn_name, '~', account_name_parent) AS content
    FROM records WHERE txn_date IS NOT NULL AND txn_amount IS NOT NULL
), numbered AS (
    SELECT content || '_' || row_number() OVER (PARTITION BY file_id, content ORDER BY record_no)
               AS txn_id, * EXCLUDE (layout, record_no, content)
    FROM keyed
)
SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_id) = 1
"""

KEYED_LINES = f"""
SELECT txn_id, account_name_parent, txn_date, txn_name, txn_amount FROM ({STATEMENT_LINES})
"""

CATEGORISED_LINES = f"""
SELECT txn_id, account_name_parent, txn_date, txn_name, txn_amount,
       coalesce(category_cell, 'No Category') AS txn_cat,
       if(category_cell != 'No Category', 'Complete', 'New') AS txn_cond_fmt
FROM ({STATEMENT_LINES}) LEFT JOIN (
    FROM ({KEYED_GRID_ROWS})
    QUALIFY row_number() OVER (PARTITION BY key_cell ORDER BY pull_id DESC, row_no DESC) = 1
) ON key_cell = txn_id
"""

OWNER_TABS = f"""
SELECT owner_name, row_number() OVER (PARTITION BY owner_name ORDER BY txn_id DESC) AS row_no,
       txn_date, txn_amount, txn_name, account_name_parent, txn_cat, txn_id, txn_cond_fmt
FROM ({CATEGORISED_LINES}) JOIN ({OWNED_PARENTS}) USING (account_name_parent)
"""

INCOME_REPORT = rf"""
WITH income AS (
    SELECT {field("txn_id")} AS txn_id, split_part(file_path, '/', 2) AS owner_name,
           {calendar_date(field("txn_date"))} AS txn_date,
           {plain_decimal(field("txn_amount"))} AS txn_amount
    FROM {records_by_path_sql(r"income/[^/]+/[^/]+\.csv")}
    WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_id, record_no) = 1
)
SELECT txn_id, owner_name,
       row_number() OVER (PARTITION BY owner_name ORDER BY txn_id DESC) AS row_no,
       txn_date, txn_amount
FROM income
"""

MERGED_INCOME = f"""
WITH hand_kept AS MATERIALIZED (SELECT * EXCLUDE (row_no) FROM ({INCOME_REPORT})), earned AS (
    SELECT txn_id, owner_name, txn_date, -txn_amount AS txn_amount
    FROM (FROM ({CORRECTED_LEDGER})
          QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_cat_flag DESC, seq) = 1)
    JOIN ({OWNED_PARENTS}) USING (account_name_parent)
    WHERE txn_cat = 'Income' AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
)
SELECT txn_id, owner_name,
       row_number() OVER (PARTITION BY owner_name ORDER BY txn_date DESC, txn_id DESC) AS row_no,
       txn_date, txn_amount, origin
FROM (SELECT *, 'file' AS origin FROM hand_kept
      UNION ALL SELECT *, 'ledger'
      FROM earned ANTI JOIN hand_kept USING (owner_name, txn_date, txn_amount)
      WHERE txn_id NOT IN (SELECT txn_id FROM hand_kept))
"""

MATCHED_LINES = f"""
SELECT s.txn_id, s.account_name_parent, s.txn_date, s.txn_amount, l.txn_id AS ledger_txn_id,
       (l.txn_date - s.txn_date)::INT AS day_shift
FROM ({STATEMENT_LINES}) s LEFT JOIN ledger_txns l
  ON l.account_name_parent = s.account_name_parent AND l.txn_amount = s.txn_amount
 AND abs(l.txn_date - s.txn_date) <= 3
WHERE s.account_name_parent IN (SELECT account_name_parent FROM ledger_txns)
QUALIFY row_number() OVER (PARTITION BY s.txn_id ORDER BY abs(day_shift), seq) = 1
"""
