"""DuckDB SQL equivalents of this package's readers, used to compose the jobs' SQL.

These queries favour readability over performance and expect a view for each table.
"""

ENABLED_SOURCES = """
SELECT source_name FROM feed_sources WHERE is_linked AND NOT coalesce(is_disabled, false)
"""

RESPONSES = """
SELECT * EXCLUDE (body),
       (fetched_at AT TIME ZONE 'UTC')::DATE AS fetched_on,
       json_type(body -> feed_kind) IS DISTINCT FROM 'ARRAY' AS failed,
       body ->> '$.error_code' AS error_code,
       try_cast(body ->> '$.total_transactions' AS BIGINT) AS announced,
       CASE WHEN NOT failed THEN json_extract(body -> feed_kind, '$[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(response_body) THEN response_body END AS body
      FROM feed_responses)
"""

ENTRIES = f"""
SELECT * EXCLUDE (entries, response_body),
       unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS position
FROM ({RESPONSES})
"""

ITEMS = f"""
SELECT *,
       entry ->> '$.transaction_id' AS txn_id,
       entry ->> '$.account_id' AS account_id,
       try_cast(entry ->> '$.date' AS DATE) AS txn_date,
       entry ->> '$.name' AS txn_name,
       try_cast(entry ->> '$.amount' AS DECIMAL(18,2)) AS txn_amount,
       coalesce((entry ->> '$.pending') = 'true', false) AS pending
FROM ({ENTRIES}) WHERE feed_kind = 'transactions'
"""

CSV_FILES = r"""
SELECT file_id, landed_at, file_path,
       [[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR record IN regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                                         '(?:"[^"]*"|[^"\r\n])+')] AS records
FROM drop_files
"""

CSV_RECORDS = f"""
SELECT *, len(fields) = len(header) AS full_width
FROM (SELECT file_id, landed_at, file_path, records[1] AS header, unnest(records[2:]) AS fields,
             generate_subscripts(records[2:], 1) - 1 AS record_no
      FROM ({CSV_FILES}))
"""

GRID_ROWS = """
SELECT grid.*, header,
       cells[list_position(header, 'Key')] AS key_cell,
       cells[list_position(header, 'Date')] AS date_cell,
       cells[list_position(header, 'Amount')] AS amount_cell,
       cells[list_position(header, 'Description')] AS name_cell,
       cells[list_position(header, 'Account')] AS parent_cell,
       cells[list_position(header, 'Category')] AS category_cell,
       cells[list_position(header, 'Complete')] AS flag_cell
FROM (SELECT DISTINCT * FROM review_rows) grid
JOIN (SELECT pull_id, row_no AS header_no, cells AS header FROM review_rows WHERE len(cells) = 7
      QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY row_no) = 1) USING (pull_id)
WHERE row_no > header_no
"""

KEYED_GRID_ROWS = (
    f"SELECT * FROM ({GRID_ROWS}) WHERE len(cells) = 7 AND trim(key_cell, ' ') != ''"
)

LISTED_PARENTS = """
SELECT account_name_parent, owner_name, balance_type FROM account_ref
WHERE account_name_parent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_name_parent ORDER BY seq) = 1
"""

OWNED_PARENTS = f"SELECT * FROM ({LISTED_PARENTS}) WHERE owner_name IS NOT NULL"

TAB_ROUTES = """
SELECT DISTINCT account_name_parent, account_sheet AS tab_name FROM account_ref
WHERE account_txns_include AND account_sheet IS NOT NULL
"""


def first_per_id_sql(table: str, condition: str = "true") -> str:
    """Build a subquery for the earliest row per id among those matching ``condition``."""
    return f"""(SELECT * FROM {table} WHERE {condition}
                QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1)"""


def records_by_path_sql(pattern: str) -> str:
    """Build a subquery for full-width records in files whose whole path matches a regex."""
    return f"(FROM ({CSV_RECORDS}) WHERE full_width AND regexp_full_match(file_path, '{pattern}'))"


def field(heading: str) -> str:
    """Build an expression for the field under ``heading``, null if it is missing or empty."""
    return f"nullif(fields[list_position(header, '{heading}')], '')"


def plain_decimal(text: str) -> str:
    """Build an expression that parses a plain decimal as an amount, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '-?\d{{1,15}}(\.\d+)?')
                THEN try_cast({text} AS DECIMAL(18,2)) END"""


def calendar_date(text: str) -> str:
    """Build an expression that parses a YYYY-MM-DD or MM/DD/YYYY date, or null if invalid."""
    return rf"""(CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        END)::DATE"""


def days(start: object, end: object) -> str:
    """Build a date spine subquery with one ``bal_date`` per day, including both bounds."""
    series = f"generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS bal_date)"


def substitute_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in a subquery whose CTEs redirect the named tables to their replacements."""
    ctes = ", ".join(
        f"{name} AS (FROM {replacement})" for name, replacement in tables.items()
    )
    return f"(WITH {ctes} FROM ({query}))"
