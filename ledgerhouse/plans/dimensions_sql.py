"""DuckDB reference SQL for the queries in `dimensions`."""

from ledgerhouse.plans.shared_sql import (
    TXNS,
    VALID_AT_TXN,
    VERSION_KEY,
    VERSIONS,
    VERSIONS_LAST_NIGHT,
)

DATE_DIMENSION = """
SELECT d::DATE AS date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       isodow(d)::INT AS iso_weekday, isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(txn_ts)::DATE, max(txn_ts)::DATE, INTERVAL 1 DAY)) AS d
    FROM bank_txns
)
"""

NUMBERED_SNAPSHOTS = """
SELECT DISTINCT terminal_id, snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS n,
       struct_pack(city, region, kind, category) AS content
FROM terminal_snapshots
"""

SNAPSHOT_DIFF = f"""
WITH s AS ({NUMBERED_SNAPSHOTS}), calendar AS (SELECT DISTINCT n, snapshot_date FROM s)
SELECT coalesce(b.terminal_id, a.terminal_id) AS terminal_id, calendar.snapshot_date,
       CASE WHEN a.n IS NULL THEN 'I' WHEN b.n IS NULL THEN 'D' ELSE 'U' END AS op,
       unnest(coalesce(b.content, a.content))
FROM s a FULL JOIN s b ON a.terminal_id = b.terminal_id AND a.n + 1 = b.n
JOIN calendar ON calendar.n = coalesce(b.n, a.n + 1)
WHERE a.content IS DISTINCT FROM b.content
"""

SCD2_FROM_SNAPSHOTS = f"""
WITH s AS ({NUMBERED_SNAPSHOTS}), calendar AS (SELECT DISTINCT n, snapshot_date FROM s),
runs AS (
    SELECT terminal_id, content, min(snapshot_date) AS valid_from, max(n) + 1 AS n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY terminal_id, content ORDER BY n) AS run FROM s
    )
    GROUP BY terminal_id, content, run
)
SELECT terminal_id, valid_from, snapshot_date AS valid_to, snapshot_date IS NULL AS is_current,
       unnest(content)
FROM runs LEFT JOIN calendar USING (n)
"""

SCD1_MERGE = """
WITH earlier AS (
    SELECT * FROM account_changes WHERE received_at <= '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, seq DESC) = 1
), later AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT account_id, CASE WHEN b.op <> 'D' THEN b.tier END AS tier, b.changed_at,
       CASE WHEN b.op = 'D' THEN 'deleted' WHEN coalesce(a.op, 'D') = 'D' THEN 'inserted'
            WHEN a.tier IS DISTINCT FROM b.tier THEN 'updated' ELSE 'unchanged' END AS outcome
FROM later b LEFT JOIN earlier a USING (account_id)
WHERE a.op <> 'D' OR b.op <> 'D'
"""

SCD2_BUILD = VERSIONS

SCD2_MERGE = f"""
SELECT account_id, b.tier, valid_from, b.valid_to, b.is_current,
       CASE WHEN a.account_sk IS NULL THEN 'new'
            WHEN a.tier IS DISTINCT FROM b.tier OR a.valid_to IS DISTINCT FROM b.valid_to
            THEN 'changed' ELSE 'unchanged' END AS outcome
FROM ({VERSIONS}) b LEFT JOIN ({VERSIONS_LAST_NIGHT}) a USING (account_id, valid_from)
"""

SURROGATE_KEY = f"""
SELECT DISTINCT account_id, changed_at, {VERSION_KEY} AS account_sk FROM account_changes
"""

POINT_IN_TIME_JOIN = f"""
SELECT txn_id, t.account_id, txn_ts, tier, valid_from, valid_to
FROM ({TXNS}) t LEFT JOIN ({VERSIONS}) v ON {VALID_AT_TXN.format(v="v")}
"""

LOAD_FACT = f"""
WITH t AS (
    SELECT *, CASE WHEN received_at <= '2024-03-01' THEN 1 ELSE 2 END AS batch FROM bank_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch, received_at DESC) = 1
)
SELECT txn_id, txn_ts, txn_ts::DATE AS txn_date, t.account_id, account_sk, terminal_id, txn_type,
       status, amount, batch
FROM t LEFT JOIN ({VERSIONS}) v ON {VALID_AT_TXN.format(v="v")}
"""

REKEY_FACTS = f"""
SELECT txn_id, t.account_id, txn_ts,
       a.valid_from AS old_from, a.tier AS old_tier, b.valid_from AS new_from, b.tier AS new_tier
FROM ({TXNS}) t
LEFT JOIN ({VERSIONS_LAST_NIGHT}) a ON {VALID_AT_TXN.format(v="a")}
LEFT JOIN ({VERSIONS}) b ON {VALID_AT_TXN.format(v="b")}
WHERE old_from IS DISTINCT FROM new_from OR old_tier IS DISTINCT FROM new_tier
"""

INFERRED_MEMBERS = f"""
WITH t AS ({TXNS})
SELECT dimension, member_id, count(*) AS txns, min(txn_ts) AS first_seen, max(txn_ts) AS last_seen
FROM (
    SELECT 'account' AS dimension, account_id AS member_id, txn_ts
    FROM t ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'terminal', terminal_id, txn_ts FROM t ANTI JOIN terminals USING (terminal_id)
)
WHERE member_id IS NOT NULL
GROUP BY ALL
"""

MERGE_BLOCK_PERIODS = """
WITH periods AS (
    SELECT account_id, blocked_from, coalesce(blocked_to, 'infinity') AS ends FROM blocklist
    WHERE ends > blocked_from
), starts AS (
    SELECT DISTINCT account_id, blocked_from FROM periods a
    WHERE NOT EXISTS (
        FROM periods b WHERE b.account_id = a.account_id
            AND b.blocked_from < a.blocked_from AND a.blocked_from <= b.ends
    )
)
SELECT s.account_id, s.blocked_from, nullif(max(ends), 'infinity') AS blocked_to,
       count(*) AS order_count
FROM periods p
ASOF JOIN starts s ON s.account_id = p.account_id AND s.blocked_from <= p.blocked_from
GROUP BY ALL
"""

TIER_MIGRATION = """
WITH states AS (
    SELECT account_id, month::DATE AS month, coalesce((
        SELECT CASE WHEN op = 'D' THEN 'absent' ELSE coalesce(tier::VARCHAR, 'unset') END
        FROM account_changes c WHERE c.account_id = a.account_id AND changed_at <= a.month
        ORDER BY changed_at DESC, seq DESC LIMIT 1
    ), 'absent') AS state
    FROM (
        SELECT DISTINCT account_id, DATE '2024-01-01' + to_months(unnest([0, 1, 2, 3])) AS month
        FROM account_changes
    ) a
)
SELECT a.month, a.state AS from_state, b.state AS to_state, count(*) AS accounts
FROM states a JOIN states b ON a.account_id = b.account_id AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY ALL
"""
