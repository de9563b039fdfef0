"""DuckDB reference queries for the expected output of the balance jobs."""

from hearthbook.plans.ledger.sql import CORRECTED_LEDGER, NEW_LEDGER_ROWS
from hearthbook.sources.sql import (
    LISTED_PARENTS,
    OWNED_PARENTS,
    calendar_date,
    days,
    field,
    first_per_id_sql,
    plain_decimal,
    substitute_tables,
    records_by_path_sql,
)

ROLLUP_TYPES = """(
VALUES ('liquid', 'Savings'), ('liquid', 'Checking'), ('liquid', 'CC'), ('hsa', 'HSA'),
       ('retirement', 'Retirement'), ('spendable', 'Checking'), ('spendable', 'CC')
) rollups(rollup_name, balance_type)"""


def _anchor_balances_sql(
    balance_expr: str = "bal_current", known_by: str = "9999-12-31", pick: str = "max"
) -> str:
    return f"""
        SELECT account_name_parent, bal_date AS anchor_date, coalesce(sum({balance_expr}), 0) AS anchor
        FROM raw_balances JOIN account_info USING (account_id)
        WHERE account_name_parent IS NOT NULL AND bal_date <= DATE '{known_by}' GROUP BY 1, 2
        QUALIFY bal_date = {pick}(bal_date) OVER (PARTITION BY account_name_parent)"""


def _balance_history_sql(start: str, as_of: str, anchors_sql: str) -> str:
    return f"""
        WITH anchors AS ({anchors_sql}), wanted AS (
            FROM (SELECT DISTINCT account_name_parent FROM ledger_txns
                  WHERE account_name_parent IS NOT NULL), {days(start, as_of)}
            UNION SELECT account_name_parent, anchor_date FROM anchors
        )
        SELECT account_name_parent, bal_date,
               (if(bal_date <= anchor_date, anchor, 0) + (
                   SELECT coalesce(sum(txn_amount), 0) FROM ledger_txns l
                   WHERE l.account_name_parent = wanted.account_name_parent
                     AND txn_date BETWEEN greatest(bal_date, DATE '{start}') AND DATE '{as_of}'
               ))::DECIMAL(28,2) AS bal_processed
        FROM wanted LEFT JOIN anchors USING (account_name_parent)"""


def _opening_balances_sql(pick: str) -> str:
    signed_balance = "if(account_type = 'credit', -bal_current, bal_current)"
    return f"""
        SELECT account_name_parent, bal_date,
               (anchor + coalesce(sum(txn_amount) FILTER (txn_date >= bal_date), 0)
                       - coalesce(sum(txn_amount) FILTER (txn_date > anchor_date), 0)
               )::DECIMAL(28,2) AS opening_balance
        FROM ({_anchor_balances_sql(signed_balance, pick=pick)})
        LEFT JOIN ledger_txns USING (account_name_parent), {days("2023-01-01", "2024-06-30")}
        GROUP BY account_name_parent, bal_date, anchor"""


BALANCE_HISTORY = _balance_history_sql(
    "2023-01-01", "2024-06-30", _anchor_balances_sql()
)

FROZEN_AND_RESTATED = f"""
SELECT account_name_parent, bal_date, coalesce(a.bal_processed, b.bal_processed) AS bal_processed,
       if(a.bal_processed IS NULL, DATE '2024-06-09', DATE '2024-05-31') AS stored_on,
       coalesce(b.bal_processed, a.bal_processed) AS bal_restated
FROM ({_balance_history_sql("2024-05-01", "2024-05-31", _anchor_balances_sql(known_by="2024-05-31"))}) a
FULL JOIN ({_balance_history_sql("2024-05-10", "2024-06-09", _anchor_balances_sql(known_by="2024-06-09"))}) b
USING (account_name_parent, bal_date)
"""

INCREMENTAL_HISTORY = f"""
WITH built AS MATERIALIZED (FROM ledger_txns UNION ALL BY NAME FROM ({NEW_LEDGER_ROWS})),
     corrected AS MATERIALIZED (FROM {substitute_tables(CORRECTED_LEDGER, ledger_txns="built")}),
     earlier AS MATERIALIZED ({_balance_history_sql("2023-01-01", "2024-06-09", _anchor_balances_sql())})
SELECT *, DATE '2024-06-09' AS stored_on FROM earlier
UNION ALL
SELECT *, DATE '2024-06-30' FROM {substitute_tables(BALANCE_HISTORY, ledger_txns="corrected")}
ANTI JOIN earlier USING (account_name_parent, bal_date)
"""

OPENING_BALANCES = _opening_balances_sql("max")

HISTORY_FROM_EARLIEST = f"""
SELECT account_name_parent, bal_date, earliest.opening_balance AS bal_processed,
       (latest.opening_balance - earliest.opening_balance)::DECIMAL(28,2) AS unexplained
FROM ({_opening_balances_sql("min")}) earliest
JOIN ({OPENING_BALANCES}) latest USING (account_name_parent, bal_date)
"""

OWNER_BALANCES = f"""
SELECT owner_name, rollup_name, bal_date, sum(opening_balance)::DECIMAL(28,2) AS total_balance,
       count(*) AS parent_count
FROM ({OPENING_BALANCES}) JOIN ({OWNED_PARENTS}) USING (account_name_parent)
JOIN {ROLLUP_TYPES} USING (balance_type) GROUP BY ALL
"""

FILLED_BALANCES = rf"""
WITH readings AS (
    SELECT split_part(file_path, '/', 2) AS account_name_parent, file_id, record_no,
           {calendar_date(field("date"))} AS bal_date, {plain_decimal(field("balance"))} AS amount
    FROM {records_by_path_sql(r"balances/[^/]+/balance\.csv")}
), observations AS MATERIALIZED (
    SELECT account_name_parent, bal_date, if(balance_type = 'CC', -amount, amount) AS amount
    FROM readings JOIN ({LISTED_PARENTS}) USING (account_name_parent)
    WHERE amount IS NOT NULL AND bal_date BETWEEN DATE '2022-12-20' AND DATE '2024-06-30'
    QUALIFY row_number() OVER (PARTITION BY account_name_parent, bal_date
                               ORDER BY file_id, record_no) = 1
)
SELECT account_name_parent, bal_date, balance_type,
       last_value(amount IGNORE NULLS)
           OVER (PARTITION BY account_name_parent ORDER BY bal_date) AS balance,
       amount IS NOT NULL AS observed
FROM (FROM ({LISTED_PARENTS}), {days("2022-12-20", "2024-06-30")})
LEFT JOIN observations USING (account_name_parent, bal_date)
WHERE bal_date <= (SELECT max(bal_date) FROM observations)
"""

ROLLUP_TOTALS = f"""
SELECT rollup_name, bal_date, coalesce(sum(balance), 0)::DECIMAL(28,2) AS total_balance,
       count(balance) AS account_count
FROM ({FILLED_BALANCES}) JOIN {ROLLUP_TYPES} USING (balance_type) GROUP BY ALL
"""

UNEXPLAINED_CHANGES = f"""
WITH steps AS (
    SELECT account_id, account_type, bal_date, lag(bal_date) OVER by_day AS prev_date,
           bal_current::DECIMAL(28,2) - lag(bal_current) OVER by_day AS difference
    FROM raw_balances JOIN account_info USING (account_id) WHERE bal_current IS NOT NULL
    WINDOW by_day AS (PARTITION BY account_id ORDER BY bal_date) QUALIFY prev_date IS NOT NULL
)
SELECT s.account_id, bal_date, prev_date, count(txn_id) AS txn_count,
       difference::DECIMAL(28,2) AS balance_change,
       (coalesce(sum(txn_amount), 0) * if(account_type = 'credit', 1, -1))::DECIMAL(28,2)
           AS expected_change,
       (balance_change - expected_change)::DECIMAL(28,2) AS unexplained
FROM steps s LEFT JOIN {first_per_id_sql("raw_txns")} t
  ON t.account_id = s.account_id AND txn_date > prev_date AND txn_date <= bal_date
GROUP BY s.account_id, account_type, bal_date, prev_date, difference
"""

REGISTER = """
SELECT seq, txn_id, l.account_id, txn_date, txn_amount, bal_date, bal_current,
       sum(coalesce(txn_amount, 0)) OVER (PARTITION BY l.account_id ORDER BY txn_date, seq)
           ::DECIMAL(28,2) AS running_total
FROM (FROM ledger_txns WHERE txn_date IS NOT NULL) l
ASOF LEFT JOIN (FROM raw_balances WHERE bal_current IS NOT NULL) b
  ON l.account_id = b.account_id AND txn_date > bal_date
"""

CREDIT_UTILISATION = """
SELECT account_id, date_trunc('month', bal_date)::DATE AS bal_month, count(*) AS snapshot_count,
       max(bal_current::DOUBLE / bal_limit::DOUBLE) AS peak_utilisation,
       last(bal_current::DOUBLE / bal_limit::DOUBLE ORDER BY bal_date) AS closing_utilisation,
       last(bal_current ORDER BY bal_date) AS closing_balance
FROM raw_balances JOIN account_info USING (account_id)
WHERE account_type = 'credit' AND bal_current IS NOT NULL AND bal_limit > 0 GROUP BY ALL
"""

OVERDRAFT_SPELLS = """
WITH deposits AS (
    SELECT account_id, bal_date, bal_current FROM raw_balances JOIN account_info USING (account_id)
    WHERE account_type = 'depository'
), overdrawn AS (
    SELECT *, (SELECT min(bal_date) FROM deposits later WHERE later.account_id = d.account_id
               AND later.bal_date > d.bal_date AND later.bal_current >= 0) AS recovered_on
    FROM deposits d WHERE bal_current < 0
)
SELECT account_id, min(bal_date) AS first_date, max(bal_date) AS last_date,
       count(*) AS snapshot_count, min(bal_current) AS lowest_balance, recovered_on
FROM overdrawn GROUP BY account_id, recovered_on
"""

PARENT_BALANCES = """
SELECT account_name_parent, bal_date, coalesce(sum(bal_current), 0)::DECIMAL(28,2) AS balance,
       count(*) AS account_count
FROM raw_balances JOIN account_info USING (account_id)
WHERE account_name_parent IS NOT NULL GROUP BY ALL
"""

LEDGER_DAILY_NET = """
SELECT account_name_parent, txn_date, coalesce(sum(txn_amount), 0)::DECIMAL(28,2) AS net_amount
FROM ledger_txns WHERE account_name_parent IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
"""

ANCHOR_GAPS = f"""
SELECT account_id, account_name_parent, anchor_date, max(bal_date) AS last_known_on,
       arg_max(bal_current, bal_date) AS last_known_balance
FROM account_info JOIN ({_anchor_balances_sql()}) USING (account_name_parent)
LEFT JOIN (FROM raw_balances WHERE bal_current IS NOT NULL) USING (account_id)
GROUP BY 1, 2, 3 HAVING last_known_on IS DISTINCT FROM anchor_date
"""
