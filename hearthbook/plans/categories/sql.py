"""DuckDB reference queries for the category jobs, using brute-force neighbour search."""

from hearthbook.plans.ledger.sql import CORRECTED_LEDGER
from hearthbook.plans.statements.sql import STATEMENT_LINES
from hearthbook.sources.sql import (
    OWNED_PARENTS,
    field,
    first_per_id_sql,
    substitute_tables,
    records_by_path_sql,
)

# DuckDB's levenshtein counts bytes, so map each non-ASCII character to an unused ASCII one.
NAMES_IN_ASCII = """
WITH names AS (
    SELECT DISTINCT txn_name FROM (FROM ledger_txns UNION ALL BY NAME FROM training_labels)
    WHERE txn_name IS NOT NULL
), used AS (
    SELECT DISTINCT unnest(regexp_extract_all(txn_name, '(?s).')) AS symbol FROM names
), swaps AS (
    SELECT (SELECT coalesce(string_agg(symbol, ''), '') FROM used WHERE unicode(symbol) > 127) wide,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)
            WHERE chr(code::INT) NOT IN (FROM used)) AS unused
)
SELECT txn_name, if(length(wide) <= length(unused), translate(txn_name, wide, unused),
                    error('too many distinct characters')) AS spelled
FROM names, swaps
"""

UNLABELLED_ROWS = (
    "(FROM ledger_txns WHERE txn_cat = '' AND NOT txn_cat_flag AND txn_name NOT NULL)"
)

TEST_ROWS = """(FROM ledger_txns ANTI JOIN training_labels USING (txn_id)
                WHERE txn_cat_flag AND txn_name IS NOT NULL AND txn_cat != '')"""


def _ranked_neighbours_sql(relation: str) -> str:
    """Build SQL ranking all training rows by distance to each distinct name in ``relation``."""
    return f"""(
        WITH spellings AS MATERIALIZED ({NAMES_IN_ASCII})
        SELECT txn_name, row_number() OVER (PARTITION BY txn_name ORDER BY edit_distance, train_seq)
               ::INT AS rank_no, train_seq, train_name, train_cat, edit_distance
        FROM (SELECT a.txn_name, b.txn_name AS train_name,
                     levenshtein(a.spelled, b.spelled)::INT AS edit_distance
              FROM (FROM spellings SEMI JOIN {relation} USING (txn_name)) a,
                   (FROM spellings SEMI JOIN training_labels USING (txn_name)) b)
        JOIN (SELECT seq AS train_seq, txn_name AS train_name, txn_cat AS train_cat
              FROM training_labels) USING (train_name))"""


def _winning_vote_sql(neighbours_sql: str, group_keys: str) -> str:
    """Build SQL for each group's most common neighbour label (``vote``) and its ``votes`` count."""
    return f"""(
        SELECT {group_keys}, train_cat AS vote, count(*)::INT AS votes FROM ({neighbours_sql})
        WHERE train_cat IS NOT NULL GROUP BY {group_keys}, train_cat
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY count(*) DESC, train_cat) = 1)"""


NEAREST_LABELS = (
    f"SELECT * FROM {_ranked_neighbours_sql(UNLABELLED_ROWS)} WHERE rank_no <= 10"
)

CLOSE_LABELS = f"SELECT * FROM {_ranked_neighbours_sql('ledger_txns')} WHERE rank_no <= 10 AND edit_distance <= 5"

PREDICTED_LEDGER = f"""
SELECT l.* REPLACE (coalesce(vote, txn_cat) AS txn_cat), vote IS NOT NULL AS predicted
FROM ledger_txns l LEFT JOIN {_winning_vote_sql(NEAREST_LABELS, "txn_name")} v
  ON v.txn_name = if(txn_cat = '' AND NOT txn_cat_flag, l.txn_name, NULL)
"""

PREDICTIONS = f"""
SELECT seq, txn_id, txn_name, txn_cat, txn_cat_flag, predicted FROM ({PREDICTED_LEDGER})
"""

PREDICTIONS_WITHIN_CUTOFF = f"""
WITH near AS MATERIALIZED ({NEAREST_LABELS} AND edit_distance <= 5)
SELECT seq, txn_id, coalesce(vote, '') AS txn_cat, coalesce(votes, 0) AS votes,
       coalesce(found, 0)::INT AS neighbour_count, nearest_distance
FROM {UNLABELLED_ROWS}
LEFT JOIN {_winning_vote_sql("FROM near", "txn_name")} USING (txn_name)
LEFT JOIN (SELECT txn_name, count(*) AS found, min(edit_distance) AS nearest_distance
           FROM near GROUP BY txn_name) USING (txn_name)
"""

PREDICTIONS_BY_OWNER = f"""
WITH owned AS MATERIALIZED (
    FROM ledger_txns JOIN ({OWNED_PARENTS}) USING (account_name_parent)
    JOIN ({NAMES_IN_ASCII}) USING (txn_name)
), unlabelled AS (
    FROM owned WHERE txn_cat = '' AND NOT txn_cat_flag
), near AS (
    SELECT a.seq, b.txn_cat AS train_cat
    FROM unlabelled a JOIN owned b ON a.owner_name = b.owner_name AND b.txn_cat_flag
    QUALIFY row_number() OVER (PARTITION BY a.seq
                               ORDER BY levenshtein(a.spelled, b.spelled), b.seq) <= 10
)
SELECT seq, txn_id, owner_name, coalesce(vote, '') AS txn_cat, coalesce(votes, 0) AS votes
FROM unlabelled LEFT JOIN {_winning_vote_sql("FROM near", "seq")} USING (seq)
"""

STATEMENT_SUGGESTIONS = f"""
WITH lines AS MATERIALIZED (
    SELECT txn_id, txn_name, '' AS txn_cat, false AS txn_cat_flag FROM ({STATEMENT_LINES})
), near AS (FROM {substitute_tables(NEAREST_LABELS, ledger_txns="lines")})
SELECT txn_id, txn_name, vote AS suggested_cat, coalesce(votes, 0) AS votes
FROM lines LEFT JOIN {_winning_vote_sql("FROM near", "txn_name")} USING (txn_name)
"""

CONFUSION_TABLE = f"""
WITH near AS (FROM {_ranked_neighbours_sql(TEST_ROWS)} WHERE rank_no <= 10)
SELECT txn_cat AS actual_cat, coalesce(vote, '') AS predicted_cat, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY txn_cat) AS share_of_actual
FROM {TEST_ROWS} LEFT JOIN {_winning_vote_sql("FROM near", "txn_name")} USING (txn_name) GROUP BY 1, 2
"""

ACCURACY_BY_K = f"""
WITH ks AS (
    SELECT range::INT AS k FROM range(1, 21)
), near AS (
    FROM (FROM {_ranked_neighbours_sql(TEST_ROWS)} WHERE rank_no <= 20) JOIN ks ON rank_no <= k
), marks AS (
    SELECT k, count(seq) AS tested, count(*) FILTER (vote = txn_cat) AS correct
    FROM ks LEFT JOIN {TEST_ROWS} ON true
    LEFT JOIN {_winning_vote_sql("FROM near", "txn_name, k")} USING (txn_name, k) GROUP BY k
)
SELECT *, correct / nullif(tested, 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best
FROM marks
"""

SUSPECT_LABELS = f"""
WITH named AS MATERIALIZED (
    FROM training_labels JOIN ({NAMES_IN_ASCII}) USING (txn_name)
), near AS (
    SELECT a.seq, b.txn_cat AS train_cat FROM named a JOIN named b ON a.txn_id != b.txn_id
    QUALIFY row_number() OVER (PARTITION BY a.seq
                               ORDER BY levenshtein(a.spelled, b.spelled), b.seq) <= 10
)
SELECT seq, txn_id, txn_name, txn_cat, vote AS suggested_cat, votes
FROM named JOIN {_winning_vote_sql("FROM near", "seq")} USING (seq) WHERE votes >= 6 AND vote != txn_cat
"""

LABEL_HISTORY = rf"""
SELECT split_part(file_path, '/', 2) || ':' || record_no AS txn_id, file_id, record_no,
       {field("txn_desc")} AS txn_name, {field("txn_cat")} AS txn_cat
FROM {records_by_path_sql(r"history/[^/]+\.csv")}
WHERE file_id IN (SELECT max(file_id) FROM drop_files GROUP BY file_path)
"""

NEW_TRAINING_ROWS = f"""
SELECT txn_id, txn_name, txn_cat,
       (SELECT coalesce(max(seq), 0) FROM training_labels) + row_number() OVER (ORDER BY txn_id) seq
FROM {first_per_id_sql("ledger_txns", "txn_cat_flag")} ANTI JOIN training_labels USING (txn_id)
"""

RELABELLED_TRAINING = f"""
SELECT txn_id, if(i.seq IS NULL, s.txn_name, i.txn_name) AS txn_name,
       if(i.seq IS NULL, s.txn_cat, i.txn_cat) AS txn_cat,
       CASE WHEN s.seq IS NULL THEN 'added'
            WHEN i.seq IS NULL THEN 'kept'
            WHEN s.txn_name IS DISTINCT FROM i.txn_name OR s.txn_cat IS DISTINCT FROM i.txn_cat
            THEN 'replaced' ELSE 'kept' END AS outcome
FROM {first_per_id_sql("training_labels")} s
FULL JOIN {first_per_id_sql("ledger_txns", "txn_cat_flag")} i USING (txn_id)
"""

LABEL_CONFLICTS = """
SELECT txn_name, sum(n)::BIGINT AS row_count, list(txn_cat ORDER BY txn_cat) AS label_list,
       first(txn_cat ORDER BY n DESC, txn_cat) AS top_label, max(n) AS top_count
FROM (SELECT txn_name, txn_cat, count(*) AS n FROM training_labels
      WHERE txn_name IS NOT NULL AND txn_cat IS NOT NULL GROUP BY ALL)
GROUP BY txn_name HAVING count(*) > 1
"""

CATEGORY_CROSSWALK = f"""
SELECT feed_cat_detail, first(txn_cat ORDER BY n DESC, txn_cat) AS txn_cat,
       sum(n)::BIGINT AS confirmed_count, max(n) / sum(n) AS agreement
FROM (SELECT feed_cat_detail, txn_cat, count(*) AS n
      FROM {first_per_id_sql("raw_txns")}
      JOIN {first_per_id_sql("ledger_txns", "txn_cat_flag")} USING (txn_id)
      WHERE feed_cat_detail IS NOT NULL AND txn_cat != '' GROUP BY ALL)
GROUP BY feed_cat_detail
"""

EDITS_AND_PREDICTIONS = f"""
WITH corrected AS MATERIALIZED ({CORRECTED_LEDGER})
SELECT seq, txn_id, dense_rank() OVER (ORDER BY cause)::INT AS revision, cause,
       txn_cat, txn_cat_flag, txn_date, txn_amount
FROM (SELECT 'edit' AS cause, * FROM corrected WHERE changed
      UNION ALL BY NAME
      SELECT 'guess' AS cause, * FROM {substitute_tables(PREDICTED_LEDGER, ledger_txns="corrected")}
      WHERE predicted)
"""

_PREDICTED_LABELS = _winning_vote_sql(NEAREST_LABELS, "txn_name")

PREDICTIONS_BEFORE_AND_AFTER = f"""
WITH grown AS MATERIALIZED (FROM training_labels UNION ALL BY NAME FROM ({NEW_TRAINING_ROWS}))
SELECT txn_name, row_count, earlier.vote AS guess_before, later.vote AS guess_after,
       coalesce(later.votes, 0) AS votes
FROM (SELECT txn_name, count(*) AS row_count FROM {UNLABELLED_ROWS} GROUP BY txn_name)
LEFT JOIN {_PREDICTED_LABELS} earlier USING (txn_name)
LEFT JOIN {substitute_tables(_PREDICTED_LABELS, training_labels="grown")} later USING (txn_name)
"""
