"""DuckDB SQL equivalents of the queries in `relational`."""

from ledgerhouse.plans.shared_sql import TXNS

PROJECT_FILTER = """
SELECT txn_id, account_id, received_at, txn_ts::DATE AS txn_date,
       (amount * 100)::BIGINT AS amount_cents, txn_ts::TIME < '06:00' AS is_night
FROM bank_txns
WHERE status = 'APPROVED' AND txn_type IN ('PAYMENT', 'WITHDRAWAL')
    AND amount BETWEEN 50 AND 5000 AND props LIKE '%stripe%'
"""

EQUI_JOINS = f"""
SELECT account_id, txn_id,
       CASE WHEN txn_id IS NULL THEN 'account_only' WHEN a.account_id IS NULL THEN 'txn_only'
            ELSE 'both' END AS side, amount, segment, opening_balance
FROM ({TXNS}) t FULL JOIN accounts a USING (account_id)
"""

SEMI_ANTI_JOINS = f"""
WITH t AS ({TXNS})
SELECT account_id, segment,
       CASE WHEN account_id IN (SELECT account_id FROM t WHERE status = 'APPROVED') THEN 'active'
            WHEN account_id IN (SELECT account_id FROM t) THEN 'attempts_only'
            ELSE 'unused' END AS activity
FROM accounts
"""

THETA_CROSS_JOINS = f"""
WITH t AS ({TXNS}), grid AS (
    SELECT txn_type, unnest([0, 10, 100, 1000, 10000])::DECIMAL(18,2) AS band_from,
           unnest([10, 100, 1000, 10000, NULL])::DECIMAL(18,2) AS band_to
    FROM (SELECT DISTINCT txn_type FROM t WHERE txn_type IS NOT NULL)
)
SELECT band_from, band_to, g.txn_type, count(txn_id) AS txns,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM grid g LEFT JOIN t ON t.txn_type = g.txn_type
    AND amount >= band_from AND (amount < band_to OR band_to IS NULL)
GROUP BY ALL
"""

SUBQUERIES = f"""
WITH p AS (FROM ({TXNS}) WHERE txn_type = 'PAYMENT' AND status = 'APPROVED' AND amount IS NOT NULL),
own AS (SELECT account_id, count(*) AS n, sum(amount) AS total FROM p GROUP BY account_id)
SELECT txn_id, account_id, amount, total::DOUBLE / n AS account_mean
FROM p JOIN own USING (account_id)
WHERE amount * n > total AND amount * (SELECT count(*) FROM p) > (SELECT sum(amount) FROM p)
    AND account_id IN (SELECT account_id FROM accounts)
    AND NOT EXISTS (FROM blocklist b WHERE b.account_id = p.account_id)
"""

SORT_LIMIT = f"""
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, txn_id) AS place,
       txn_id, txn_ts, account_id, amount
FROM ({TXNS}) QUALIFY place BETWEEN 101 AND 200
"""

TOP_K_PER_GROUP = f"""
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, txn_id))::INT AS place,
       txn_id, txn_ts, amount
FROM ({TXNS})
WHERE status = 'APPROVED' AND txn_type <> 'DEPOSIT'
    AND account_id IS NOT NULL AND amount IS NOT NULL
QUALIFY place <= 3
"""

SET_OPERATIONS = f"""
WITH a AS (SELECT txn_date, account_id FROM ({TXNS}) WHERE account_id IS NOT NULL),
b AS (SELECT txn_date + 1 AS txn_date, account_id FROM a)
SELECT d AS txn_date,
    (SELECT count(*) FROM (FROM a UNION FROM b) WHERE txn_date = d) AS union_set,
    (SELECT count(*) FROM (FROM a INTERSECT FROM b) WHERE txn_date = d) AS intersect_set,
    (SELECT count(*) FROM (FROM a EXCEPT FROM b) WHERE txn_date = d) AS except_set,
    (SELECT count(*) FROM (FROM a UNION ALL FROM b) WHERE txn_date = d) AS union_bag,
    (SELECT count(*) FROM (FROM a INTERSECT ALL FROM b) WHERE txn_date = d) AS intersect_bag,
    (SELECT count(*) FROM (FROM a EXCEPT ALL FROM b) WHERE txn_date = d) AS except_bag
FROM (SELECT DISTINCT txn_date AS d FROM a)
"""
