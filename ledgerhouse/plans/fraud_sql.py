"""DuckDB SQL equivalents of the queries in `fraud`.

The four rules read the transactions from a relation ``t``, which each query defines.
"""

from ledgerhouse.plans.shared_sql import EXTRACTED_TXNS, TXNS, TXNS_LAST_NIGHT, VERDICTS

INVALID_ATTEMPTS = """
SELECT * FROM (
    SELECT txn_id, account_id, txn_ts, coalesce(txn_ts >= expires_at, false) AS expired,
           EXISTS (
               FROM blocklist b WHERE b.account_id = t.account_id
                   AND blocked_from <= txn_ts AND txn_ts < coalesce(blocked_to, 'infinity')
           ) AS blocked
    FROM t LEFT JOIN accounts USING (account_id)
)
WHERE expired OR blocked
"""

CITY_CHANGES_TEMPLATE = """
SELECT txn_id, account_id, txn_ts, trim(city, ' ') AS city, lag(txn_id) OVER w AS prev_txn_id,
       lag(trim(city, ' ')) OVER w AS prev_city,
       epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w) AS gap_micros
FROM {located} WHERE account_id IS NOT NULL AND trim(city, ' ') <> ''
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id)
QUALIFY prev_city <> trim(city, ' ')
"""

CITY_CHANGES = CITY_CHANGES_TEMPLATE.format(
    located="t JOIN terminals USING (terminal_id)"
)

DECREASING_AMOUNT_SEQUENCES = """
SELECT txn_id, account_id, txn_ts, amount, lag(txn_id, 2) OVER w AS first_txn_id,
       lag(amount, 2) OVER w AS first_amount,
       epoch_us(txn_ts) - epoch_us(lag(txn_ts, 2) OVER w) AS span_micros
FROM t WHERE account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id)
QUALIFY status = 'APPROVED' AND lag(status) OVER w = 'DECLINED'
    AND lag(status, 2) OVER w = 'DECLINED'
    AND first_amount > lag(amount) OVER w AND lag(amount) OVER w > amount
"""

DEBITS_WITH_HISTORY = """
SELECT txn_id, account_id, txn_ts, amount, count(*) OVER w AS history_count,
       (sum(amount) OVER w)::DECIMAL(28,2) AS history_total
FROM t
WHERE status = 'APPROVED' AND txn_type <> 'DEPOSIT'
    AND account_id IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_count >= 5
"""

JUMPS = f"SELECT * FROM ({CITY_CHANGES}) WHERE gap_micros <= 3600000000"

PROBES = (
    f"SELECT * FROM ({DECREASING_AMOUNT_SEQUENCES}) WHERE span_micros <= 86400000000"
)

SPIKES = f"SELECT * FROM ({DEBITS_WITH_HISTORY}) WHERE amount * history_count > 4 * history_total"

HISTORY_HITS = f"""
SELECT txn_id, 'location_jump' AS rule FROM ({JUMPS})
UNION ALL SELECT txn_id, 'amount_probing' FROM ({PROBES})
UNION ALL SELECT txn_id, 'spend_spike' FROM ({SPIKES})
"""

REPORT_ROWS = f"""
SELECT txn_id, rule, txn_ts, txn_date, account_id, client_name, segment, amount
FROM ({HISTORY_HITS} UNION ALL SELECT txn_id, 'invalid_account' FROM ({INVALID_ATTEMPTS}))
JOIN t USING (txn_id) LEFT JOIN accounts USING (account_id)
"""

INVALID_ACCOUNT = f"WITH t AS ({TXNS}) {INVALID_ATTEMPTS}"

LOCATION_JUMP = f"WITH t AS ({TXNS}) {JUMPS}"

LOCATION_JUMP_AS_OF = f"""
WITH located AS (
    SELECT txn_id, account_id, txn_ts, city FROM ({TXNS}) t
    ASOF JOIN terminal_snapshots s ON s.terminal_id = t.terminal_id AND snapshot_date <= txn_date
)
SELECT * FROM ({CITY_CHANGES_TEMPLATE.format(located="located")}) WHERE gap_micros <= 3600000000
"""

AMOUNT_PROBING = f"WITH t AS ({TXNS}) {PROBES}"

SPEND_SPIKE = f"WITH t AS ({TXNS}) {SPIKES}"

FRAUD_REPORT = f"WITH t AS ({TXNS}) {REPORT_ROWS}"

# Fraud report aggregated by client. Requires a ``holders`` relation mapping accounts to clients.
FRAUD_PER_HOLDER = f"""
WITH flags AS (
    SELECT * EXCLUDE client_name, row_number() OVER (PARTITION BY txn_id) = 1 AS is_first
    FROM ({FRAUD_REPORT})
)
SELECT client_id, client_name,
       array_to_string(list_sort(list(DISTINCT account_id)), ',') AS account_ids,
       count(DISTINCT account_id) FILTER (is_first) AS flagged_accounts,
       count(DISTINCT txn_id) AS txns,
       coalesce(sum(amount) FILTER (is_first), 0)::DECIMAL(28,2) AS amount,
       string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules,
       min(txn_ts) AS first_at, max(txn_ts) AS last_at
FROM holders FULL JOIN flags USING (account_id)
GROUP BY ALL
"""

FRAUD_REPORT_REFRESH = f"""
WITH earlier AS (WITH t AS ({TXNS_LAST_NIGHT}) {REPORT_ROWS}), later AS ({FRAUD_REPORT})
SELECT txn_id, rule, outcome, txn_date, account_id, amount FROM (
    SELECT *, 'added' AS outcome FROM later ANTI JOIN earlier USING (txn_id, rule)
    UNION ALL SELECT *, 'kept' FROM later SEMI JOIN earlier USING (txn_id, rule)
    UNION ALL SELECT *, 'withdrawn' FROM earlier ANTI JOIN later USING (txn_id, rule)
)
"""

FRAUD_REPORT_EXPORT = f"""
SELECT txn_date AS report_date, txn_id, rule, txn_ts, account_id, client_name, segment, amount
FROM ({FRAUD_REPORT}) FULL JOIN (
    SELECT d::DATE AS txn_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(d)
) USING (txn_date)
"""

EXTRACTS_TO_FRAUD_REPORT = f"WITH t AS ({EXTRACTED_TXNS}) {REPORT_ROWS}"

FRAUD_SUMMARY = f"""
WITH report AS ({FRAUD_REPORT})
SELECT date_trunc('month', txn_ts)::DATE AS month, segment, rule, count(*) AS flags,
       count(DISTINCT account_id) AS accounts, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM (FROM report UNION SELECT * REPLACE ('all' AS rule) FROM report)
GROUP BY ALL
"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH t AS ({TXNS})
SELECT rule, setting, count(txn_id) AS flags, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM (
    SELECT 'location_jump' AS rule, setting, txn_id FROM unnest([5, 15, 30, 60, 120]) s(setting)
    LEFT JOIN ({CITY_CHANGES}) ON gap_micros <= setting::BIGINT * 60000000
    UNION ALL
    SELECT 'amount_probing', setting, txn_id FROM unnest([5, 20, 60, 1440]) s(setting)
    LEFT JOIN ({DECREASING_AMOUNT_SEQUENCES}) ON span_micros <= setting::BIGINT * 60000000
    UNION ALL
    SELECT 'spend_spike', setting, txn_id FROM unnest([2, 3, 4, 6, 10]) s(setting)
    LEFT JOIN ({DEBITS_WITH_HISTORY}) ON amount * history_count > setting * history_total
) LEFT JOIN t USING (txn_id)
GROUP BY ALL
"""

FRAUD_RULE_PRECISION = f"""
WITH report AS ({FRAUD_REPORT}), verdicts AS (FROM ({VERDICTS}) SEMI JOIN bank_txns USING (txn_id))
SELECT rule, count(txn_id) AS flagged, count(is_fraud) AS reviewed,
       count(*) FILTER (is_fraud) AS confirmed, confirmed / nullif(reviewed, 0) AS precision_rate,
       confirmed / nullif((SELECT count(*) FROM verdicts WHERE is_fraud), 0) AS recall_rate
FROM unnest(['invalid_account', 'location_jump', 'amount_probing', 'spend_spike', 'all']) r(rule)
LEFT JOIN (SELECT txn_id, rule FROM report UNION SELECT txn_id, 'all' FROM report) USING (rule)
LEFT JOIN verdicts USING (txn_id)
GROUP BY rule
"""

FRAUD_CASES = f"""
WITH flagged AS (
    SELECT txn_id, txn_ts, account_id, amount, list(rule) AS hits FROM ({FRAUD_REPORT}) GROUP BY ALL
), openers AS (
    SELECT account_id, txn_ts, txn_id FROM flagged
    QUALIFY coalesce(txn_ts - INTERVAL 24 HOURS
                     > lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id), true)
)
SELECT o.account_id, o.txn_id AS first_txn_id, min(f.txn_ts) AS opened_at, max(f.txn_ts) AS last_at,
       count(*) AS txns, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount,
       array_to_string(list_sort(list_distinct(flatten(list(hits)))), ',') AS rules
FROM flagged f ASOF JOIN openers o ON o.account_id = f.account_id AND o.txn_ts <= f.txn_ts
GROUP BY o.account_id, o.txn_id
"""

COMPROMISED_TERMINALS = f"""
WITH t AS (FROM ({TXNS}) LEFT JOIN ({VERDICTS}) USING (txn_id))
SELECT v.terminal_id, count(DISTINCT v.account_id) AS visitors,
       count(DISTINCT f.account_id) AS victims, victims / visitors AS victim_share
FROM t v LEFT JOIN (FROM t WHERE is_fraud) f ON f.account_id = v.account_id
    AND f.terminal_id IS DISTINCT FROM v.terminal_id
    AND v.txn_ts < f.txn_ts AND f.txn_ts <= v.txn_ts + INTERVAL 14 DAYS
WHERE v.status = 'APPROVED' AND v.terminal_id IS NOT NULL AND v.is_fraud IS NOT TRUE
GROUP BY v.terminal_id HAVING victims > 0
"""

DUPLICATE_CHARGES = f"""
SELECT txn_id, account_id, terminal_id, amount, lag(txn_id) OVER w AS prev_txn_id,
       epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w) AS gap_micros
FROM ({TXNS})
WHERE txn_type = 'PAYMENT' AND status = 'APPROVED' AND amount > 0
    AND account_id IS NOT NULL AND terminal_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id, terminal_id, amount ORDER BY txn_ts, txn_id)
QUALIFY gap_micros <= 60000000
"""

VELOCITY_FEATURES = f"""
SELECT txn_id, account_id, count(*) OVER last_hour AS txns_1h, count(*) OVER last_day AS txns_24h,
       count(*) OVER last_week AS txns_7d,
       coalesce(sum(amount) OVER last_day, 0)::DECIMAL(28,2) AS amount_24h,
       count(*) FILTER (status = 'DECLINED') OVER last_day AS declines_24h,
       count(DISTINCT terminal_id) OVER last_day AS terminals_24h,
       CASE WHEN terminal_id IS NOT NULL
            THEN txn_ts = min(txn_ts) OVER (PARTITION BY account_id, terminal_id)
       END AS new_terminal
FROM ({TXNS}) WHERE account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts),
    last_hour AS (w RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    last_day AS (w RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    last_week AS (w RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
