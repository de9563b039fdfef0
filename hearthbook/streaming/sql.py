"""DuckDB reference queries for each stream's output after all input has been processed."""

from hearthbook.plans.categories.sql import PREDICTED_LEDGER
from hearthbook.plans.cleanup.sql import CLEANED_LEDGER, CLEANED_RAW, UNPURGED_TXNS
from hearthbook.plans.ingest.sql import (
    FEED_ACCOUNTS,
    NEW_FEED_ACCOUNTS,
    UNSEEN_ITEMS,
    UNSEEN_SNAPSHOTS,
    VALID_ITEMS,
)
from hearthbook.plans.ledger.sql import NEW_LEDGER_ROWS
from hearthbook.plans.statements.sql import STATEMENT_LINES
from hearthbook.sources.sql import RESPONSES, first_per_id_sql, substitute_tables

STREAMED_TXNS_SQL = f"""
SELECT txn_id, account_id, txn_date, txn_name, txn_amount, fetched_on AS create_dt, fetch_id
FROM ({UNSEEN_ITEMS})
"""

BALANCE_SNAPSHOTS_SQL = f"""
SELECT account_id, bal_date, bal_current, bal_available, bal_limit, bal_currency_code, fetch_id
FROM (FROM raw_balances UNION ALL BY NAME FROM ({UNSEEN_SNAPSHOTS}))
"""

WEEKLY_INTAKE_SQL = f"""
WITH weeks AS (
    SELECT fetch_id, date_trunc('week', max(fetched_at) AT TIME ZONE 'UTC')::DATE AS week
    FROM feed_responses GROUP BY fetch_id
), offers AS (
    SELECT 'raw_txns' AS table_name, week, txn_id AS id, NULL::DATE AS day
    FROM ({VALID_ITEMS}) JOIN weeks USING (fetch_id) WHERE NOT pending
    UNION
    SELECT 'raw_balances', week, account_id, fetched_on
    FROM ({FEED_ACCOUNTS}) JOIN weeks USING (fetch_id)
), known AS (
    SELECT 'raw_txns' AS table_name, NULL::DATE AS week, txn_id AS id, NULL::DATE AS day
    FROM raw_txns
    UNION SELECT 'raw_balances', NULL, account_id, bal_date FROM raw_balances
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id, day ORDER BY week NULLS FIRST) AS n
    FROM (FROM offers UNION ALL FROM known)
)
SELECT table_name, week, count(*) AS offered, count(*) FILTER (n = 1) AS added
FROM ranked WHERE week IS NOT NULL GROUP BY ALL
"""

SOURCE_HEALTH_SQL = f"""
WITH fetches AS (
    SELECT source_name, fetch_id, bool_or(failed) AS broken, max(fetched_at) AS ended_at,
           bool_or(error_code = 'ITEM_LOGIN_REQUIRED') AS asks_for_login
    FROM ({RESPONSES}) GROUP BY ALL
), marked AS (
    SELECT *, bool_and(broken) OVER (PARTITION BY source_name ORDER BY fetch_id DESC) AS in_streak
    FROM fetches
)
SELECT source_name, count(*) AS fetch_count, count(*) FILTER (broken) AS failed_count,
       arg_max(ended_at, fetch_id) FILTER (NOT broken) AS last_good_at,
       count(*) FILTER (in_streak) AS failure_streak,
       count(*) FILTER (in_streak AND asks_for_login) > 0 AS login_needed
FROM marked GROUP BY source_name
"""

CATEGORISED_NEW_TXNS_SQL = f"""
WITH arrivals AS MATERIALIZED ({NEW_LEDGER_ROWS})
SELECT * EXCLUDE (predicted) FROM {substitute_tables(PREDICTED_LEDGER, ledger_txns="arrivals")}
"""

DAILY_NET_SQL = f"""
SELECT account_name_parent, txn_date, count(*) AS txn_count,
       coalesce(sum(txn_amount), 0)::DECIMAL(28,2) AS net_amount
FROM {first_per_id_sql("raw_txns")} JOIN account_info USING (account_id)
WHERE txn_date IS NOT NULL AND account_name_parent IS NOT NULL GROUP BY ALL
"""

STREAMED_STATEMENT_LINES_SQL = f"""
SELECT txn_id, account_name_parent, txn_date, txn_name, txn_amount, file_id FROM ({STATEMENT_LINES})
"""

_POST_INGEST_TABLE_NAMES = {"raw_txns": "grown_txns", "account_info": "grown_accounts"}

INGESTED_AND_CATEGORISED_TXNS_SQL = f"""
WITH grown_txns AS MATERIALIZED (FROM raw_txns UNION ALL BY NAME FROM ({UNSEEN_ITEMS})),
     grown_accounts AS MATERIALIZED (FROM account_info UNION ALL BY NAME FROM ({NEW_FEED_ACCOUNTS}))
SELECT added.*, net_amount AS day_net FROM {substitute_tables(CATEGORISED_NEW_TXNS_SQL, **_POST_INGEST_TABLE_NAMES)} added
LEFT JOIN {substitute_tables(DAILY_NET_SQL, **_POST_INGEST_TABLE_NAMES)} USING (account_name_parent, txn_date)
"""


def _build_stream_phase_ctes(phase: int, fetch_time_filter: str) -> str:
    """Build CTEs for the account, raw transaction and ledger tables after a streaming phase.

    The phase ingests fetches whose latest ``fetched_at`` satisfies ``fetch_time_filter``.
    """
    previous_tables = {
        table: f"{table}_{phase - 1}"
        for table in ("raw_txns", "account_info", "ledger_txns")
    }
    post_ingest_tables = previous_tables | {
        "raw_txns": f"raw_txns_{phase}",
        "account_info": f"account_info_{phase}",
    }

    def build_append_cte(table: str, query: str, table_mapping: dict[str, str]) -> str:
        seq_expr = f", (SELECT coalesce(max(seq), 0) FROM {previous_tables[table]}) + row_number() OVER () AS seq"
        return f"""{table}_{phase} AS MATERIALIZED (
            FROM {previous_tables[table]} UNION ALL BY NAME SELECT * {"" if table == "account_info" else seq_expr}
            FROM {substitute_tables(query, feed_responses=f"responses_{phase}", **table_mapping)})"""

    return f"""responses_{phase} AS MATERIALIZED (
        FROM feed_responses QUALIFY max(fetched_at) OVER (PARTITION BY fetch_id) {fetch_time_filter}),
        {build_append_cte("account_info", NEW_FEED_ACCOUNTS, previous_tables)},
        {build_append_cte("raw_txns", STREAMED_TXNS_SQL, previous_tables)},
        {build_append_cte("ledger_txns", CATEGORISED_NEW_TXNS_SQL, post_ingest_tables)}"""


_CLEANUP_TIMESTAMP = "TIMESTAMPTZ '2024-06-17 00:00:00+00'"

LEDGER_ACROSS_CLEANUP_SQL = f"""
WITH raw_txns_0 AS (FROM raw_txns), account_info_0 AS (FROM account_info),
     ledger_txns_0 AS (FROM ledger_txns), {_build_stream_phase_ctes(1, f"< {_CLEANUP_TIMESTAMP}")},
     unpurged AS (FROM {substitute_tables(UNPURGED_TXNS, raw_txns="raw_txns_1")}),
     raw_txns_2 AS MATERIALIZED (FROM {substitute_tables(CLEANED_RAW, raw_txns="unpurged")}),
     ledger_txns_2 AS MATERIALIZED (FROM {substitute_tables(CLEANED_LEDGER, ledger_txns="ledger_txns_1")}),
     account_info_2 AS (FROM account_info_1), {_build_stream_phase_ctes(3, f">= {_CLEANUP_TIMESTAMP}")}
SELECT final.* EXCLUDE (seq), txn_id NOT IN (SELECT txn_id FROM ledger_txns_2) AS after_cleanup,
       net_amount AS day_net
FROM ledger_txns_3 final
LEFT JOIN {substitute_tables(DAILY_NET_SQL, raw_txns="raw_txns_3", account_info="account_info_3")}
USING (account_name_parent, txn_date)
"""
