"""DuckDB reference SQL for the queries in `streams`."""

from ledgerhouse.plans.fraud_sql import HISTORY_HITS, INVALID_ATTEMPTS
from ledgerhouse.plans.shared_sql import TXNS, VERSIONS

FIRST_ON_TIME = """
SELECT * FROM bank_txns WHERE received_at BETWEEN txn_ts AND txn_ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at) = 1
"""

STREAM_LOAD_FACT = f"""
SELECT txn_id, txn_ts, txn_date, account_id, terminal_id, txn_type, status, amount, received_at
FROM ({TXNS})
"""

STREAM_ACCOUNT_HISTORY = f"SELECT * EXCLUDE account_sk FROM ({VERSIONS})"

STREAM_INVALID_ACCOUNT = f"""
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_ts FROM bank_txns) {INVALID_ATTEMPTS}
"""

STREAM_FRAUD_ALERTS = f"""
WITH t AS ({FIRST_ON_TIME})
SELECT txn_id, rule, account_id, txn_ts, amount FROM ({HISTORY_HITS}) JOIN t USING (txn_id)
"""

STREAM_HOURLY_TURNOVER = f"""
SELECT date_trunc('hour', txn_ts) AS hour_start, region, count(*) AS txns,
       count(*) FILTER (status = 'DECLINED') AS declined,
       coalesce(sum(amount) FILTER (status = 'APPROVED'), 0)::DECIMAL(28,2) AS turnover
FROM ({FIRST_ON_TIME}) LEFT JOIN terminals USING (terminal_id) GROUP BY ALL
"""

STREAM_DECLINE_BURSTS = """
WITH declines AS (
    SELECT DISTINCT txn_id, account_id, txn_ts, time_bucket(INTERVAL 5 MINUTES, txn_ts) AS slot
    FROM bank_txns WHERE status = 'DECLINED' AND account_id IS NOT NULL
)
SELECT account_id, window_start, count(*) AS declines
FROM (SELECT account_id, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start FROM declines)
GROUP BY ALL HAVING count(*) >= 3
"""

STREAM_ACCOUNT_SESSIONS = f"""
WITH paused AS (
    SELECT *, txn_ts - INTERVAL 30 MINUTES
        > lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts) AS after_pause
    FROM ({FIRST_ON_TIME}) WHERE account_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY txn_ts) AS pauses
    FROM paused
)
SELECT account_id, min(txn_ts) AS started_at, max(txn_ts) AS ended_at, count(*) AS txns,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM numbered GROUP BY account_id, pauses
"""

STREAM_REVIEW_JOIN = """
SELECT DISTINCT review_id, txn_id, reviewed_at, received_at, account_id, amount
FROM txn_reviews JOIN bank_txns USING (txn_id)
WHERE is_fraud AND received_at BETWEEN reviewed_at - INTERVAL 14 DAYS AND reviewed_at
"""
