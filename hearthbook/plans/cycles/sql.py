"""DuckDB SQL equivalents of the cycles, with the stages expressed as chained CTEs."""

from hearthbook.plans.categories.sql import (
    LABEL_HISTORY,
    NEW_TRAINING_ROWS,
    PREDICTED_LEDGER,
)
from hearthbook.plans.ingest.sql import (
    NEW_FEED_ACCOUNTS,
    NEW_FEED_TXNS,
    NEW_MANUAL_ACCOUNTS,
    NEW_MANUAL_TXNS,
)
from hearthbook.plans.ledger.sql import CORRECTED_LEDGER, NEW_LEDGER_ROWS
from hearthbook.plans.review.sql import MERGED_EDITS
from hearthbook.plans.statements.sql import CATEGORISED_LINES, STATEMENT_LINES
from hearthbook.sources.sql import substitute_tables

_STORED_TABLES = (
    "account_info",
    "raw_txns",
    "ledger_txns",
    "sheet_edits",
    "training_labels",
)
_INITIAL_STATE_CTES = ", ".join(
    f"{table}_0 AS (FROM {table})" for table in _STORED_TABLES
)
_LEDGER_COLUMNS = """txn_id, account_id, txn_name, txn_date, txn_amount, account_name_parent,
    account_name, txn_cat, txn_cat_flag"""


def _run_ctes(
    run_no: int,
    start: str,
    end: str,
    fetch_filter="true",
    pull_filter="true",
    files="true",
) -> str:
    """Build CTEs for the table state after run ``run_no``; the three predicates filter its inputs."""
    cte_by_table = {table: f"{table}_{run_no - 1}" for table in _STORED_TABLES}
    ctes = []

    def add_cte(table: str, query: str, name: str | None = None) -> None:
        ctes.append(
            f"{name or table}_{run_no} AS MATERIALIZED (FROM {substitute_tables(query, **cte_by_table)})"
        )
        cte_by_table[table] = f"{name or table}_{run_no}"

    def add_union_cte(table: str, query: str, name: str | None = None) -> None:
        add_cte(table, f"FROM {table} UNION ALL BY NAME FROM ({query})", name)

    responses_query = f"""SELECT * REPLACE (
        greatest(window_start, DATE '{start}') AS window_start,
        least(window_end, DATE '{end}') AS window_end) FROM feed_responses WHERE {fetch_filter}"""
    add_cte("feed_responses", responses_query)
    add_cte("review_rows", f"FROM review_rows WHERE {pull_filter}")
    add_cte("drop_files", f"FROM drop_files WHERE {files}")
    add_union_cte("account_info", NEW_FEED_ACCOUNTS, "fed_accounts")
    add_union_cte("raw_txns", NEW_FEED_TXNS, "fed_txns")
    add_union_cte("account_info", NEW_MANUAL_ACCOUNTS)
    add_union_cte("raw_txns", NEW_MANUAL_TXNS)
    add_union_cte("ledger_txns", NEW_LEDGER_ROWS, "built")
    add_cte("sheet_edits", f"SELECT 0 AS seq, * EXCLUDE (pulled) FROM ({MERGED_EDITS})")
    add_cte("ledger_txns", CORRECTED_LEDGER, "corrected")
    add_union_cte("training_labels", NEW_TRAINING_ROWS)
    add_cte("ledger_txns", f"SELECT seq, {_LEDGER_COLUMNS} FROM ({PREDICTED_LEDGER})")
    return ", ".join(ctes)


def _weekly_run_ctes(
    run_no: int, start: str, last_run_date: str, run_date: str, files: str = "false"
) -> str:
    def build_batch_filter(table: str, id_column: str, timestamp_column: str) -> str:
        batch_date = f"coalesce(max({timestamp_column} AT TIME ZONE 'UTC')::DATE, DATE '0001-01-02')"
        return f"""{id_column} IN (SELECT {id_column} FROM {table} GROUP BY 1
                                  HAVING {batch_date} > DATE '{last_run_date}' AND {batch_date} <= DATE '{run_date}')"""

    fetch_filter = build_batch_filter("feed_responses", "fetch_id", "fetched_at")
    return _run_ctes(
        run_no,
        start,
        run_date,
        fetch_filter,
        build_batch_filter("review_rows", "pull_id", "pulled_at"),
        files,
    )


REFRESHED_LEDGER = f"""
WITH {_INITIAL_STATE_CTES}, {_run_ctes(1, "2023-01-01", "2024-06-30")}
SELECT {_LEDGER_COLUMNS}, seq IS NULL AS is_new FROM ledger_txns_1
"""

WEEKLY_LEDGER = f"""
WITH {_INITIAL_STATE_CTES},
     {_weekly_run_ctes(1, "2024-05-17", "0001-01-01", "2024-06-16")},
     {_weekly_run_ctes(2, "2024-05-24", "2024-06-16", "2024-06-23")},
     {_weekly_run_ctes(3, "2024-05-31", "2024-06-23", "2024-06-30", files="true")}
SELECT {_LEDGER_COLUMNS},
       CASE WHEN seq IS NOT NULL THEN NULL
            WHEN txn_id IN (SELECT txn_id FROM ledger_txns_1) THEN DATE '2024-06-16'
            WHEN txn_id IN (SELECT txn_id FROM ledger_txns_2) THEN DATE '2024-06-23'
            ELSE DATE '2024-06-30' END AS added_on
FROM ledger_txns_3
"""

_REFRESH_FROM_EMPTY = substitute_tables(
    REFRESHED_LEDGER,
    raw_txns="no_txns",
    account_info="no_accounts",
    ledger_txns="no_ledger",
    sheet_edits="no_edits",
    training_labels="old_budgets",
)

INITIAL_LEDGER = f"""
WITH no_txns AS (FROM raw_txns LIMIT 0), no_accounts AS (FROM account_info LIMIT 0),
     no_ledger AS (FROM ledger_txns LIMIT 0), no_edits AS (FROM sheet_edits LIMIT 0),
     old_budgets AS MATERIALIZED (
         SELECT row_number() OVER (ORDER BY file_id, record_no) AS seq, txn_id, txn_name, txn_cat
         FROM ({LABEL_HISTORY}))
SELECT * EXCLUDE (is_new) FROM {_REFRESH_FROM_EMPTY}
"""

REFRESHED_STATEMENTS = f"""
WITH backlog AS (FROM drop_files WHERE landed_at < TIMESTAMPTZ '2024-06-10 00:00:00+00'),
     sent_out AS MATERIALIZED (FROM {substitute_tables(CATEGORISED_LINES, drop_files="backlog")})
SELECT *, 1 AS added_in FROM sent_out
UNION ALL
SELECT txn_id, account_name_parent, txn_date, txn_name, txn_amount, 'No Category', 'New', 2
FROM ({STATEMENT_LINES}) ANTI JOIN sent_out USING (txn_id)
"""
