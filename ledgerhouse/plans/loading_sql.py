"""DuckDB SQL equivalents of the queries in `loading`."""

from ledgerhouse.plans.shared_sql import (
    CLEANSED_LINES,
    EXTRACTED_TXNS,
    HEADER,
    TXNS,
    TXNS_LAST_NIGHT,
    VALID_AT_TXN,
    VERSIONS,
    VERSIONS_LAST_NIGHT,
)

BUILD_WAREHOUSE = f"""
WITH states AS (
    SELECT account_id, changed_at, CASE WHEN op <> 'D' THEN tier END AS tier FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY seq DESC) = 1
)
SELECT month, nullif(trim(region, ' '), '') AS region, tier,
       count(*) AS txns, sum(amount)::DECIMAL(28,2) AS turnover
FROM ({TXNS}) t
ASOF LEFT JOIN states s ON s.account_id = t.account_id AND s.changed_at <= t.txn_ts
LEFT JOIN terminals USING (terminal_id)
WHERE status = 'APPROVED' AND amount IS NOT NULL
GROUP BY 1, 2, 3
"""

RUN_ETL = f"""
WITH t AS (SELECT 1 AS batch, * FROM ({TXNS_LAST_NIGHT}) UNION ALL SELECT 2, * FROM ({TXNS})),
v AS (SELECT 1 AS batch, * FROM ({VERSIONS_LAST_NIGHT}) UNION ALL SELECT 2, * FROM ({VERSIONS})),
facts AS (
    SELECT t.batch, t.amount, v.account_sk
    FROM t LEFT JOIN v ON v.batch = t.batch AND {VALID_AT_TXN.format(v="v")}
    WHERE amount IS NOT NULL
), counts AS (
    SELECT b AS batch,
        (SELECT count(*) FROM facts WHERE batch = b) AS fact_transaction,
        (SELECT count(*) FROM t WHERE batch = b AND amount IS NULL) AS rejected,
        (SELECT count(*) FROM accounts) AS dim_account,
        CASE WHEN b = 2 THEN (SELECT count(*) FROM terminals) ELSE (
            SELECT count(DISTINCT terminal_id) FROM terminal_snapshots
            WHERE snapshot_date = (SELECT max(snapshot_date) FROM terminal_snapshots)
        ) END AS dim_terminal,
        (SELECT count(DISTINCT (account_id, blocked_from, blocked_to)) FROM blocklist) AS blocklist,
        (SELECT count(DISTINCT seq) FROM account_changes
         WHERE b = 2 OR received_at <= '2024-03-31') AS account_changes,
        (SELECT count(*) FROM v WHERE batch = b) AS dim_account_hist
    FROM (VALUES (1), (2)) batches(b)
)
SELECT batch, table_name, row_count,
       CASE WHEN table_name = 'fact_transaction' THEN (
           SELECT coalesce(sum(amount), 0) FROM facts f WHERE f.batch = c.batch
       ) END::DECIMAL(28,2) AS amount,
       CASE WHEN table_name = 'fact_transaction' THEN (
           SELECT count(*) FROM facts f WHERE f.batch = c.batch AND account_sk IS NULL
       ) END AS unversioned
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE batch) INTO NAME table_name VALUE row_count) c
"""

ETL_BACKFILL_RESTART = """
WITH numbered AS (
    SELECT *, CASE WHEN received_at <= '2024-02-01' THEN 1 WHEN received_at <= '2024-03-01' THEN 2
                   WHEN received_at <= '2024-03-31' THEN 3 ELSE 4 END AS batch
    FROM bank_txns
), latest AS (
    SELECT batch, txn_id, amount, count(*) OVER (PARTITION BY batch, txn_id) AS deliveries,
           (txn_ts, account_id, terminal_id, txn_type, status, amount) AS content
    FROM numbered
    QUALIFY row_number() OVER (PARTITION BY batch, txn_id ORDER BY received_at DESC) = 1
), compared AS (
    SELECT *, lag(batch) OVER w IS NULL AS is_new, lead(batch, 1, 5) OVER w AS replaced_in,
           content IS DISTINCT FROM lag(content) OVER w AS differs
    FROM latest WINDOW w AS (PARTITION BY txn_id ORDER BY batch)
)
SELECT b AS batch, coalesce(sum(deliveries) FILTER (c.batch = b), 0)::BIGINT AS extracted,
       count(*) FILTER (c.batch = b AND is_new) AS inserted,
       count(*) FILTER (c.batch = b AND NOT is_new AND differs) AS updated,
       count(*) FILTER (c.batch = b AND NOT differs) AS unchanged,
       count(txn_id) AS stored_rows, coalesce(sum(amount), 0)::DECIMAL(28,2) AS stored_amount
FROM (VALUES (1), (2), (3), (4)) batches(b)
LEFT JOIN compared c ON c.batch <= b AND b < replaced_in
GROUP BY b
"""

WRITE_PARTITIONS = f"""
SELECT txn_date, count(*) FILTER (NOT merged) AS rows_before,
       count(*) FILTER (merged) AS rows_after,
       coalesce(sum(amount) FILTER (merged), 0)::DECIMAL(28,2) AS amount_after,
       bool_or(txn_id IN (SELECT txn_id FROM bank_txns WHERE received_at > '2024-03-31')) AS touched
FROM (SELECT false AS merged, * FROM ({TXNS_LAST_NIGHT}) UNION ALL SELECT true, * FROM ({TXNS}))
GROUP BY txn_date
"""

READ_TABLE = "SELECT * FROM bank_txns"

WRITE_SNAPSHOT = """
SELECT d::DATE AS as_of, account_id, count(*) AS orders
FROM generate_series(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 MONTH) days(d)
JOIN blocklist ON blocked_from <= d AND d < coalesce(blocked_to, 'infinity')
GROUP BY ALL
"""

DEDUP_LATEST = """
SELECT *, count(*) OVER (PARTITION BY txn_id) AS deliveries FROM bank_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1
"""

INCREMENTAL_EXTRACT = """
SELECT CASE WHEN received_at <= '2024-02-01' THEN 1 WHEN received_at <= '2024-03-01' THEN 2
            ELSE 3 END AS run_no, txn_id, txn_ts, account_id, amount, received_at
FROM bank_txns
"""

READ_DELIMITED = f"""
WITH lines AS (
    SELECT *, len(string_split(raw_line, ';')) <> 7 AS malformed,
           CASE WHEN NOT malformed
                THEN [nullif(x, '') FOR x IN string_split(raw_line, ';')] END AS f
    FROM txn_extracts WHERE raw_line <> {HEADER}
)
SELECT file_name, line_no, f[1] AS txn_id, f[2] AS txn_ts, f[3] AS account_id, f[4] AS terminal_id,
       f[5] AS txn_type, f[6] AS status, f[7] AS amount, malformed,
       CASE WHEN malformed THEN raw_line END AS bad_line
FROM lines
"""

CLEANSE_EXTRACTS = f"SELECT * EXCLUDE file_date FROM ({CLEANSED_LINES})"

CLEANSE = (
    f"SELECT file_date, reasons, count(*) AS lines FROM ({CLEANSED_LINES}) GROUP BY ALL"
)

LOAD_EXTRACT_FILES = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (raw_line = {HEADER}) AS headers,
       count(c.reasons) AS rejected, count(c.txn_id) - count(w.txn_id) AS superseded,
       count(w.txn_id) AS loaded, coalesce(sum(w.amount), 0)::DECIMAL(28,2) AS amount
FROM txn_extracts
LEFT JOIN ({CLEANSED_LINES}) c USING (file_name, line_no)
LEFT JOIN ({EXTRACTED_TXNS}) w USING (file_name, line_no)
GROUP BY file_name
"""

JDBC_TRANSFER = (
    "SELECT account_id, client_name, segment, opening_balance, expires_at FROM accounts"
)
