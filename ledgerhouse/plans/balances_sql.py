"""DuckDB reference SQL for the queries in `balances`."""

from ledgerhouse.plans.shared_sql import TXNS, TXNS_LAST_NIGHT

BALANCES_TEMPLATE = """
WITH grid AS (
    SELECT account_id, coalesce(opening_balance, 0) AS opening,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
               AS date
    FROM accounts
), booked AS (
    SELECT g.account_id, date, opening,
           coalesce(sum(amount) FILTER (txn_type = 'DEPOSIT'), 0)::DECIMAL(28,2) AS credit,
           coalesce(sum(amount) FILTER (txn_type <> 'DEPOSIT'), 0)::DECIMAL(28,2) AS debit
    FROM grid g LEFT JOIN (FROM ({txns}) WHERE status = 'APPROVED') t
        ON t.account_id = g.account_id AND txn_date = date
    GROUP BY ALL
)
SELECT account_id, date, credit, debit,
       (opening + sum(credit - debit) OVER (PARTITION BY account_id ORDER BY date))::DECIMAL(28,2)
           AS closing_balance
FROM booked
"""

DAILY_BALANCE = BALANCES_TEMPLATE.format(txns=TXNS)

DAILY_BALANCE_REFRESH = f"""
SELECT b.*, a.closing_balance AS old_balance
FROM ({DAILY_BALANCE}) b
JOIN ({BALANCES_TEMPLATE.format(txns=TXNS_LAST_NIGHT)}) a USING (account_id, date)
WHERE a.credit <> b.credit OR a.debit <> b.debit OR a.closing_balance <> b.closing_balance
"""

MONTHLY_STATEMENT = f"""
SELECT account_id, date_trunc('month', date)::DATE AS month,
       arg_min(closing_balance - credit + debit, date)::DECIMAL(28,2) AS start_balance,
       sum(credit)::DECIMAL(28,2) AS credit, sum(debit)::DECIMAL(28,2) AS debit,
       arg_max(closing_balance, date) AS end_balance, min(closing_balance) AS min_balance,
       avg(closing_balance) AS mean_balance
FROM ({DAILY_BALANCE}) GROUP BY 1, 2
"""

OVERDRAFT_SPELLS = f"""
SELECT account_id, min(date) AS first_day, max(date) AS last_day, count(*)::INT AS day_count,
       min(closing_balance) AS lowest_balance, max(date) = '2024-03-31' AS ongoing
FROM (
    SELECT *, count(*) FILTER (closing_balance >= 0)
        OVER (PARTITION BY account_id ORDER BY date) AS days_in_credit
    FROM ({DAILY_BALANCE})
)
WHERE closing_balance < 0 GROUP BY account_id, days_in_credit
"""
