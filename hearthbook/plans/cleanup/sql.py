"""What the cleanup jobs return, as DuckDB SQL."""

from hearthbook.plans.categories.sql import NAMES_IN_ASCII
from hearthbook.sources.sql import first_per_id, reading


def _not_blocked(column: str) -> str:
    return f"NOT EXISTS (FROM blocklist WHERE entry_kind = '{column}' AND entry_value = {column})"


def _sized(table: str, order: str, *grouping: str) -> str:
    """The rows that the first two rules leave, with the size of their group."""
    columns = (*grouping, "txn_name", "txn_amount")
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {", ".join(columns)}) AS group_size
        FROM (FROM {table} WHERE {_not_blocked("txn_id")}
              QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {order}) = 1)
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)})"""


def _components(nodes: str, edges: str) -> str:
    """Each ``node`` with the smallest one that it can reach along symmetric ``edges`` (a, b)."""
    return f"""(
        WITH RECURSIVE edges AS MATERIALIZED ({edges}), reach(node, other) AS (
            SELECT node, node FROM ({nodes})
            UNION SELECT b, other FROM reach JOIN edges ON a = node WHERE other < b
        )
        SELECT node, min(other) AS component FROM reach GROUP BY node)"""


_CONFIRMED_FIRST = "txn_cat_flag DESC NULLS LAST, seq"
_SIZED_RAW = _sized("raw_txns", "seq", "account_id")
_SIZED_LEDGER = _sized(
    "ledger_txns", _CONFIRMED_FIRST, "account_id", "account_name_parent", "account_name"
)
_SIZED_EDITS = _sized("sheet_edits", _CONFIRMED_FIRST, "account_name_parent")
_SURVIVES = f"group_size = 1 AND {_not_blocked('txn_name')}"


def _outcomes(table: str, order: str, sized: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, seq, txn_id, CASE
            WHEN NOT {_not_blocked("txn_id")} THEN 'blocked_id'
            WHEN row_number() OVER (PARTITION BY txn_id ORDER BY {order}) > 1 THEN 'repeated_id'
            WHEN seq NOT IN (SELECT seq FROM {sized} WHERE group_size = 1) THEN 'ambiguous'
            WHEN {_not_blocked("txn_name")} THEN 'kept' ELSE 'blocked_name' END AS outcome
        FROM {table}"""


CLEANUP_OUTCOMES = f"""
{_outcomes("raw_txns", "seq", _SIZED_RAW)}
UNION ALL {_outcomes("ledger_txns", _CONFIRMED_FIRST, _SIZED_LEDGER)}
UNION ALL {_outcomes("sheet_edits", _CONFIRMED_FIRST, _SIZED_EDITS)}
"""

CLEANED_RAW = f"""
SELECT txn_id, seq, account_id, txn_date, txn_name, txn_amount FROM {_SIZED_RAW} WHERE {_SURVIVES}
"""

CLEANED_LEDGER = f"""
SELECT seq, txn_id, * EXCLUDE (seq, txn_id, group_size) FROM {_SIZED_LEDGER} WHERE {_SURVIVES}
"""

CLEANED_EDITS = f"""
SELECT txn_id, * EXCLUDE (txn_id, group_size) FROM {_SIZED_EDITS} WHERE {_SURVIVES}
"""

DUPLICATE_HISTOGRAM = f"""
SELECT table_name, group_size, count(*) AS row_count
FROM (SELECT 'raw_txns' AS table_name, group_size FROM {_SIZED_RAW}
      UNION ALL SELECT 'ledger_txns', group_size FROM {_SIZED_LEDGER}
      UNION ALL SELECT 'sheet_edits', group_size FROM {_SIZED_EDITS})
GROUP BY ALL
"""

WITHOUT_MANUAL_ACCOUNTS = """
SELECT seq, txn_id, account_id, txn_date, txn_name, txn_amount FROM raw_txns
WHERE regexp_matches(account_id, 'MANUAL_') IS NOT TRUE
"""

UNPURGED_TXNS = (
    "SELECT * FROM raw_txns WHERE regexp_matches(account_id, 'MANUAL_') IS NOT TRUE"
)

REMOVED_ROWS = f"""
WITH unpurged AS MATERIALIZED ({UNPURGED_TXNS})
SELECT 'raw_txns' AS table_name, seq, txn_id, 'purged' AS reason
FROM raw_txns ANTI JOIN unpurged USING (seq)
UNION ALL FROM {reading(CLEANUP_OUTCOMES, raw_txns="unpurged")} WHERE outcome != 'kept'
"""

ARCHIVED_AND_STAYING = """
WITH txns AS MATERIALIZED (
    SELECT 'ledger_txns' AS table_name, 1 AS rank, seq, txn_id, txn_date FROM ledger_txns
    UNION ALL SELECT 'raw_txns', 2, seq, txn_id, txn_date FROM raw_txns
    UNION ALL SELECT 'sheet_edits', 3, seq, txn_id, txn_date FROM sheet_edits
), old AS MATERIALIZED (
    SELECT txn_id FROM txns GROUP BY txn_id
    HAVING first(txn_date ORDER BY rank, seq) < DATE '2024-01-01'
), places AS (
    SELECT table_name, txn_id AS row_id, txn_id IN (FROM old) AS moved FROM txns
    UNION ALL SELECT 'raw_balances', account_id, bal_date < DATE '2024-01-01' FROM raw_balances
    UNION ALL SELECT 'training_labels', txn_id, true FROM training_labels
    UNION ALL SELECT DISTINCT 'training_labels', txn_id, false
              FROM ledger_txns ANTI JOIN old USING (txn_id) WHERE txn_cat_flag
)
SELECT table_name, row_id, count(*) FILTER (moved) AS archived_rows,
       count(*) FILTER (NOT moved) AS stored_rows
FROM places GROUP BY ALL
"""

LOOKALIKE_PAIRS = f"""
WITH comparable AS MATERIALIZED (
    SELECT *, translate(txn_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') folded
    FROM {first_per_id("ledger_txns")} WHERE txn_name != ''
)
SELECT a.txn_id AS txn_id_a, b.txn_id AS txn_id_b, account_name_parent, txn_amount,
       abs(a.txn_date - b.txn_date)::INT AS days_apart, a.account_id = b.account_id AS same_account
FROM comparable a JOIN comparable b USING (account_name_parent, txn_amount)
WHERE a.txn_id < b.txn_id AND days_apart <= 3
  AND (starts_with(a.folded, b.folded) OR starts_with(b.folded, a.folded))
"""

_LOOKALIKE_EDGES = f"""
SELECT unnest([txn_id_a, txn_id_b]) AS a, unnest([txn_id_b, txn_id_a]) AS b FROM ({LOOKALIKE_PAIRS})
"""

LOOKALIKE_CLUSTERS = f"""
SELECT txn_id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size,
       row_number() OVER (PARTITION BY component ORDER BY txn_cat_flag DESC, seq) = 1 AS is_kept
FROM {first_per_id("ledger_txns")}
JOIN {_components("SELECT txn_id AS node FROM ledger_txns", _LOOKALIKE_EDGES)} ON node = txn_id
QUALIFY cluster_size > 1
"""

_SPELLING_EDGES = """
SELECT x.txn_name AS a, y.txn_name AS b FROM counted x JOIN counted y
  ON if(abs(length(x.spelled) - length(y.spelled)) <= 2, levenshtein(x.spelled, y.spelled), 3) <= 2
"""

SPELLING_CLUSTERS = f"""
WITH counted AS MATERIALIZED (
    SELECT txn_name, spelled, count(*) AS row_count
    FROM ledger_txns JOIN ({NAMES_IN_ASCII}) USING (txn_name) GROUP BY ALL
)
SELECT txn_name, row_count,
       first_value(txn_name) OVER (PARTITION BY component ORDER BY row_count DESC, txn_name)
           AS cluster_name,
       count(*) OVER (PARTITION BY component) AS cluster_size
FROM counted
JOIN {_components("SELECT txn_name AS node FROM counted", _SPELLING_EDGES)} ON node = txn_name
"""

_ACCOUNT_EDGES = """
WITH marks AS (
    SELECT DISTINCT account_id, account_name_parent, txn_date, txn_name, txn_amount
    FROM raw_txns JOIN account_info USING (account_id)
)
SELECT x.account_id AS a, y.account_id AS b
FROM marks x JOIN marks y USING (account_name_parent, txn_date, txn_name, txn_amount)
WHERE x.account_id != y.account_id GROUP BY ALL HAVING count(*) >= 3
"""

ACCOUNT_GROUPS = f"""
SELECT node AS account_id, component AS group_id,
       count(*) OVER (PARTITION BY component) AS group_size
FROM {_components("SELECT account_id AS node FROM account_info", _ACCOUNT_EDGES)}
"""
