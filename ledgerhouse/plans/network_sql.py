"""DuckDB SQL equivalents of the queries in `network`."""

from ledgerhouse.plans.shared_sql import TXNS

TRANSFERS = f"""
SELECT * FROM ({TXNS})
WHERE txn_type = 'TRANSFER' AND status = 'APPROVED' AND amount > 0 AND account_id <> payee_id
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE numbers AS (
    SELECT account_id, kind, regexp_replace(number, '[^0-9]', '', 'g') AS digits
    FROM (UNPIVOT accounts ON document_no, phone INTO NAME kind VALUE number)
    WHERE trim(digits, '0') <> ''
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT r.account_id, b.account_id
    FROM reached r JOIN numbers a ON a.account_id = r.other JOIN numbers b USING (kind, digits)
)
SELECT account_id, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other IN (SELECT account_id FROM blocklist)) AS blocked_accounts
FROM reached GROUP BY account_id
"""

TRACE_FUNDS = f"""
WITH RECURSIVE transfers AS ({TRANSFERS}), trails(account_id, hops, ends_at) AS (
    SELECT payee_id, 1, txn_ts FROM transfers SEMI JOIN blocklist USING (account_id)
    UNION
    SELECT payee_id, hops + 1, txn_ts FROM trails JOIN transfers USING (account_id)
    WHERE txn_ts > ends_at AND hops < 5
)
SELECT account_id, min(hops) AS hops, min(ends_at) AS reached_at
FROM trails ANTI JOIN blocklist USING (account_id) GROUP BY account_id
"""

RISK_PROPAGATION = f"""
WITH RECURSIVE transfers AS ({TRANSFERS}), risks(step, account_id, listed, risk) AS (
    SELECT 0, account_id, account_id IN (SELECT account_id FROM blocklist),
           (account_id IN (SELECT account_id FROM blocklist))::DOUBLE
    FROM (SELECT account_id FROM transfers UNION SELECT payee_id FROM transfers)
    UNION ALL
    SELECT own.step + 1, own.account_id, own.listed, CASE WHEN own.listed THEN 1
        ELSE coalesce(0.85 * sum(amount * sender.risk) / sum(amount), 0) END
    FROM risks own LEFT JOIN transfers t ON t.payee_id = own.account_id
    LEFT JOIN risks sender ON sender.account_id = t.account_id
    WHERE own.step < 10 GROUP BY own.step, own.account_id, own.listed
)
SELECT account_id, listed, risk FROM risks WHERE step = 10
"""
