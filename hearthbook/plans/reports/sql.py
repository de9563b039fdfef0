"""DuckDB SQL equivalents of the report job outputs."""

from hearthbook.plans.statements.sql import INCOME_REPORT
from hearthbook.sources.sql import OWNED_PARENTS, first_per_id_sql

CATEGORY_FREQUENCY = """
SELECT txn_cat, date_trunc('month', txn_date)::DATE AS txn_month, count(*) AS txn_count,
       count(DISTINCT txn_date) AS active_days, count(DISTINCT account_name_parent) AS parent_count
FROM ledger_txns WHERE txn_date IS NOT NULL GROUP BY ALL
"""

CATEGORY_SPEND = """
WITH monthly AS (
    SELECT txn_cat, date_trunc('month', txn_date)::DATE AS txn_month,
           coalesce(sum(txn_amount) FILTER (txn_amount > 0), 0)::DECIMAL(28,2) AS money_out,
           coalesce(-sum(txn_amount) FILTER (txn_amount < 0), 0)::DECIMAL(28,2) AS money_in,
           (money_out - money_in)::DECIMAL(28,2) AS net_spend
    FROM ledger_txns WHERE txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, (m.net_spend - earlier.net_spend)::DECIMAL(28,2) AS net_change
FROM monthly m LEFT JOIN monthly earlier
  ON earlier.txn_cat = m.txn_cat AND earlier.txn_month + INTERVAL 1 MONTH = m.txn_month
"""

SPEND_SUBTOTALS = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {owner} AS owner_name, {parent} AS account_name_parent,
               {category} AS txn_cat, count(*) AS txn_count,
               sum(txn_amount)::DECIMAL(28,2) AS money_out
        FROM ledger_txns JOIN ({OWNED_PARENTS}) USING (account_name_parent)
        WHERE txn_amount > 0 GROUP BY 1, 2, 3, 4"""
    for grain, owner, parent, category in (
        ("category", "owner_name", "account_name_parent", "txn_cat"),
        ("parent", "owner_name", "account_name_parent", "'*'"),
        ("owner", "owner_name", "'*'", "'*'"),
        ("all", "'*'", "'*'", "'*'"),
    )
)

LAST_PURCHASES = f"""
SELECT account_id, merchant_name, txn_date AS last_date, txn_id AS last_txn_id,
       txn_amount AS last_amount, count(*) OVER (PARTITION BY account_id, merchant_name)
           AS purchase_count
FROM {first_per_id_sql("raw_txns")}
WHERE txn_amount > 0 AND account_id NOT NULL AND merchant_name NOT NULL AND txn_date NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, merchant_name
                           ORDER BY txn_date DESC, seq DESC) = 1
"""

TOP_MERCHANTS = f"""
SELECT account_name_parent,
       (row_number() OVER (PARTITION BY account_name_parent
                           ORDER BY money_out DESC, merchant_name))::INT AS rank_no,
       merchant_name, money_out, txn_count,
       money_out::DOUBLE / (sum(money_out) OVER (PARTITION BY account_name_parent))::DOUBLE
           AS spend_share
FROM (SELECT account_name_parent, merchant_name, sum(txn_amount)::DECIMAL(28,2) AS money_out,
             count(*) AS txn_count
      FROM {first_per_id_sql("raw_txns")} JOIN account_info USING (account_id)
      WHERE txn_amount > 0 AND merchant_name NOT NULL AND account_name_parent NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
"""

ROLLING_SPEND = """
WITH daily AS (
    SELECT account_name_parent, txn_date, sum(txn_amount)::DECIMAL(28,2) AS day_spend
    FROM ledger_txns WHERE txn_amount > 0 GROUP BY ALL
)
SELECT d.*,
       (sum(e.day_spend) FILTER (d.txn_date - e.txn_date < 30))::DECIMAL(28,2) AS spend_30d,
       coalesce(sum(e.day_spend) FILTER (d.txn_date - e.txn_date >= 30), 0)::DECIMAL(28,2)
           AS prior_30d
FROM daily d JOIN daily e
  ON e.account_name_parent = d.account_name_parent AND d.txn_date - e.txn_date BETWEEN 0 AND 59
GROUP BY ALL
"""

RECURRING_CHARGES = """
WITH gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY account_id, txn_name, txn_amount
                                             ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT account_id, txn_name, txn_amount, txn_date FROM ledger_txns
          WHERE txn_amount > 0 AND txn_name IS NOT NULL AND txn_date IS NOT NULL)
), periods AS (
    SELECT account_id, txn_name, txn_amount,
           list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INT AS period_days
    FROM gaps GROUP BY ALL
)
SELECT account_id, txn_name, txn_amount, period_days, count(*) AS charge_days,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       max(txn_date) + period_days AS next_due
FROM gaps JOIN periods USING (account_id, txn_name, txn_amount) GROUP BY 1, 2, 3, 4
HAVING count(*) >= 4 AND period_days >= 7
   AND count(*) FILTER (abs(gap - period_days) <= 3) >= 0.75 * count(gap)
"""

UNUSUAL_AMOUNTS = """
WITH purchases AS (
    FROM ledger_txns WHERE txn_amount > 0 AND account_name_parent IS NOT NULL AND txn_cat != ''
), medians AS (
    SELECT account_name_parent, txn_cat,
           list(txn_amount ORDER BY txn_amount)[(count(*) + 1) // 2] AS median_amount
    FROM purchases GROUP BY ALL HAVING count(*) >= 10
), norms AS (
    SELECT account_name_parent, txn_cat, median_amount,
           list_sort(list(abs(txn_amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18,2)
               AS median_deviation
    FROM purchases JOIN medians USING (account_name_parent, txn_cat) GROUP BY ALL
)
SELECT seq, txn_id, account_name_parent, txn_cat, txn_amount, median_amount, median_deviation
FROM purchases JOIN norms USING (account_name_parent, txn_cat)
WHERE median_deviation > 0 AND txn_amount - median_amount > 10 * median_deviation::DECIMAL(28,2)
"""

MONTHLY_CASH_FLOW = f"""
WITH flows AS (
    SELECT owner_name, txn_date, txn_amount AS earned, 0 AS spent FROM ({INCOME_REPORT})
    UNION ALL
    SELECT owner_name, txn_date, 0, txn_amount
    FROM ledger_txns JOIN ({OWNED_PARENTS}) USING (account_name_parent)
    WHERE txn_date NOT NULL AND txn_amount NOT NULL AND txn_cat NOT IN ('Income', 'Transfer')
)
SELECT *, (income - spending)::DECIMAL(28,2) AS saved,
       (sum(income - spending) OVER (PARTITION BY owner_name ORDER BY txn_month))::DECIMAL(28,2)
           AS saved_to_date,
       if(income > 0, saved::DOUBLE / income::DOUBLE, NULL) AS savings_rate
FROM (SELECT owner_name, date_trunc('month', txn_date)::DATE AS txn_month,
             sum(earned)::DECIMAL(28,2) AS income, sum(spent)::DECIMAL(28,2) AS spending
      FROM flows GROUP BY ALL)
"""

TRANSFER_PAIRS = f"""
WITH owned AS MATERIALIZED (
    FROM {first_per_id_sql("ledger_txns")} JOIN ({OWNED_PARENTS}) USING (account_name_parent)
)
SELECT o.txn_id AS out_txn_id, i.txn_id AS in_txn_id, o.owner_name, o.txn_amount,
       (i.txn_date - o.txn_date)::INT AS day_shift
FROM owned o JOIN owned i ON o.owner_name = i.owner_name AND o.txn_amount = -i.txn_amount
WHERE o.txn_amount > 0 AND o.account_id != i.account_id AND abs(day_shift) <= 3
QUALIFY row_number() OVER (PARTITION BY o.txn_id ORDER BY abs(day_shift), i.seq) = 1
    AND row_number() OVER (PARTITION BY i.txn_id ORDER BY abs(day_shift), o.seq) = 1
"""

_PAYLOADS = """
SELECT * REPLACE (if(json_type(payload) = 'OBJECT', payload, NULL) AS payload)
FROM (SELECT *, if(json_valid(raw_data), raw_data, NULL) AS payload FROM raw_txns)
"""

PAYLOAD_FIELDS = rf"""
SELECT seq, txn_id, payload IS NOT NULL AS has_payload,
       payload ->> '$.payment_channel' AS payment_channel,
       payload ->> '$.iso_currency_code' AS iso_currency_code,
       payload ->> '$.location.city' AS city, payload ->> '$.location.store_number' AS store_number,
       payload ->> '$.category[0]' AS first_category,
       try_cast(regexp_extract(payload -> '$.check_number', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS check_number
FROM ({_PAYLOADS})
"""

AUTHORISATION_TIMES = rf"""
WITH parts AS (
    SELECT *, payload ->> '$.authorized_datetime' AS authorized_text,
           regexp_extract(authorized_text,
                          '^(\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)$',
                          ['clock', 'zone']) AS part
    FROM ({_PAYLOADS})
)
SELECT seq, txn_id, authorized_text,
       try_strptime(part.clock || replace(part.zone, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
           AS authorized_at,
       ((authorized_at AT TIME ZONE 'UTC')::DATE - txn_date)::INT AS day_shift
FROM parts WHERE authorized_text IS NOT NULL
"""
