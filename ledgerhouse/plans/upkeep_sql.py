"""DuckDB reference SQL for the queries in `upkeep`."""

from ledgerhouse.plans.balances_sql import BALANCES_TEMPLATE
from ledgerhouse.plans.fraud_sql import REPORT_ROWS
from ledgerhouse.plans.shared_sql import EXTRACTED_TXNS, TXNS, TXNS_LAST_NIGHT, VERSIONS

FACTS = f"SELECT * FROM ({TXNS}) WHERE amount IS NOT NULL"

# Union of the three data marts built from the fact table ``t``.
MART_ROWS = f"""
SELECT 'dim_date' AS mart,
       unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS date
FROM t
UNION ALL BY NAME
SELECT 'mart_daily_balance' AS mart, * RENAME (closing_balance AS amount)
FROM ({BALANCES_TEMPLATE.format(txns="FROM t")})
UNION ALL BY NAME
SELECT 'mart_fraud' AS mart, * RENAME (txn_date AS date) FROM ({REPORT_ROWS})
"""

REFRESH_MARTS = f"""
WITH earlier AS (
    WITH t AS (FROM ({TXNS_LAST_NIGHT}) WHERE amount IS NOT NULL),
    accounts AS (FROM accounts_previous), blocklist AS (FROM blocklist_previous),
    terminals AS (
        SELECT DISTINCT * FROM terminal_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
    )
    {MART_ROWS}
), later AS (WITH t AS ({FACTS}) {MART_ROWS})
SELECT mart, date, account_id, txn_id, rule,
       CASE WHEN min(batch) = 2 THEN 'added' WHEN max(batch) = 1 THEN 'removed'
            WHEN count(DISTINCT (credit, debit, amount, txn_ts, client_name, segment)) = 1
            THEN 'kept' ELSE 'changed' END AS outcome,
       arg_max_null(amount, batch)::DECIMAL(28,2) AS amount
FROM (SELECT 1 AS batch, * FROM earlier UNION ALL SELECT 2, * FROM later) m
GROUP BY mart, date, account_id, txn_id, rule
"""

CONSOLIDATE_CARD_SYSTEMS = f"""
WITH facts AS (
    SELECT * RENAME (txn_id AS own_id), row_number() OVER (ORDER BY txn_id, source) AS txn_id FROM (
        SELECT 'feed' AS source, * FROM ({FACTS})
        UNION ALL BY NAME SELECT 'extract' AS source, * FROM ({EXTRACTED_TXNS})
    )
), hits AS (
    SELECT txn_id, rule, 'together' AS seen FROM (WITH t AS (FROM facts) {REPORT_ROWS})
    UNION ALL SELECT txn_id, rule, 'alone'
    FROM (WITH t AS (FROM facts WHERE source = 'feed') {REPORT_ROWS})
    UNION ALL SELECT txn_id, rule, 'alone'
    FROM (WITH t AS (FROM facts WHERE source = 'extract') {REPORT_ROWS})
)
SELECT source, own_id AS txn_id, rule, if(count(*) = 2, 'both', min(seen)) AS found,
       txn_ts, account_id, amount
FROM hits JOIN facts USING (txn_id)
GROUP BY ALL
"""

# The columns of `compact_daily_files` that do not depend on file sizes.
ARCHIVED_ROWS_PER_DAY = """
SELECT txn_ts::DATE AS txn_date,
       count(DISTINCT (received_at > '2024-02-01', received_at > '2024-03-01',
                       received_at > '2024-03-31'))::INT AS batches,
       count(*) AS row_count, count(DISTINCT txn_id) AS txns,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM bank_txns
GROUP BY ALL
"""

ERASE_EXPIRED_ACCOUNTS = f"""
WITH t AS ({FACTS}), stored AS (
    SELECT 'fact_transaction' AS table_name, account_id FROM t
    UNION ALL SELECT 'rejected', account_id FROM ({TXNS}) WHERE amount IS NULL
    UNION ALL SELECT 'dim_account', account_id FROM accounts
    UNION ALL SELECT 'account_changes', account_id FROM (SELECT DISTINCT * FROM account_changes)
    UNION ALL SELECT 'dim_account_hist', account_id FROM ({VERSIONS})
    UNION ALL SELECT 'mart_daily_balance', account_id FROM ({BALANCES_TEMPLATE.format(txns="FROM t")})
    UNION ALL SELECT 'mart_fraud', account_id FROM ({REPORT_ROWS})
), judged AS (
    SELECT *, coalesce(account_id IN (
        SELECT account_id FROM accounts ANTI JOIN blocklist USING (account_id)
        WHERE expires_at <= '2024-03-31'
    ), false) AS is_due
    FROM stored
)
SELECT table_name, count(is_due) AS rows_before, count(*) FILTER (is_due) AS erased,
       rows_before - if(table_name IN ('fact_transaction', 'rejected'), 0, erased) AS rows_after,
       count(DISTINCT account_id) FILTER (NOT is_due) AS accounts_after
FROM unnest(['fact_transaction', 'rejected', 'dim_account', 'account_changes', 'dim_account_hist',
             'mart_daily_balance', 'mart_fraud']) names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
"""
