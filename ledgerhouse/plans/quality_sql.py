"""DuckDB SQL equivalents of the queries in `quality`."""

from ledgerhouse.plans.shared_sql import TXNS, TXNS_LAST_NIGHT
from ledgerhouse.schemas import BANK_TXNS

QUALITY_CHECKS = """
WITH counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (account_id IS NULL) AS account_not_null,
           count(*) FILTER (amount IS NULL) AS amount_not_null,
           count(*) - count(DISTINCT txn_id) AS txn_id_unique,
           count(*) FILTER (amount < 0.01 OR amount > 1000000) AS amount_range,
           count(account_id) FILTER (
               account_id NOT IN (SELECT account_id FROM accounts)) AS account_known,
           count(terminal_id) FILTER (
               terminal_id NOT IN (SELECT terminal_id FROM terminals)) AS terminal_known
    FROM bank_txns
), blocks AS MATERIALIZED (
    SELECT row_number() OVER () AS n, account_id, blocked_from AS starts,
           coalesce(blocked_to, 'infinity') AS ends
    FROM blocklist
)
SELECT check_name, checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME check_name VALUE violations)
UNION ALL
SELECT 'blocks_no_overlap', (SELECT count(*) FROM blocks), count(DISTINCT a.n)
FROM blocks a JOIN blocks b USING (account_id)
WHERE a.n <> b.n AND greatest(a.starts, b.starts) < least(a.ends, b.ends)
"""

RECONCILE = f"""
WITH s AS (
    SELECT txn_date, terminal_id, count(*) AS n, sum(amount) AS total FROM ({TXNS}) GROUP BY ALL
), t AS (
    SELECT txn_date, terminal_id, count(*) AS n, sum(amount) AS total
    FROM ({TXNS_LAST_NIGHT}) GROUP BY ALL
)
SELECT coalesce(s.txn_date, t.txn_date) AS txn_date,
       coalesce(s.terminal_id, t.terminal_id) AS terminal_id,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.total, 0)::DECIMAL(28,2) AS source_amount,
       coalesce(t.total, 0)::DECIMAL(28,2) AS target_amount,
       CASE WHEN t.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'target_only'
            WHEN s.n = t.n AND source_amount = target_amount THEN 'match'
            ELSE 'differs' END AS verdict
FROM s FULL JOIN t ON s.txn_date = t.txn_date AND s.terminal_id IS NOT DISTINCT FROM t.terminal_id
"""

COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, coalesce(max(uses), 0) AS top_count
FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS uses FROM bank_txns)
""" for name in BANK_TXNS.names)
