"""DuckDB reference SQL for the queries in `aggregates`."""

from ledgerhouse.plans.shared_sql import TXNS

APPROVED_TXNS = (
    f"SELECT * FROM ({TXNS}) WHERE status = 'APPROVED' AND amount IS NOT NULL"
)

GROUP_AGGREGATE = f"""
SELECT account_id, count(*) AS txns, sum(amount)::DECIMAL(28,2) AS total,
       avg(amount) AS mean_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) FILTER (status = 'DECLINED') AS declined,
       coalesce(sum(amount) FILTER (status = 'APPROVED'), 0)::DECIMAL(28,2) AS approved_total
FROM ({TXNS}) WHERE account_id IS NOT NULL GROUP BY account_id HAVING txns >= 5
"""

DISTINCT_AGGREGATE = f"""
SELECT account_id, count(DISTINCT terminal_id) AS terminal_count,
       count(DISTINCT place) AS city_count,
       coalesce(string_agg(DISTINCT place, ',' ORDER BY place), '') AS cities
FROM ({TXNS})
LEFT JOIN (SELECT terminal_id, nullif(trim(city, ' '), '') AS place FROM terminals)
    USING (terminal_id)
WHERE account_id IS NOT NULL GROUP BY account_id
"""

SUBTOTALS = f"""
SELECT ['region_type', 'region', 'type', 'total'][grouping(region, txn_type) + 1] AS grain,
       region, txn_type, count(*) AS txns, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS turnover
FROM ({TXNS}) LEFT JOIN terminals USING (terminal_id)
WHERE status = 'APPROVED' GROUP BY CUBE (region, txn_type)
"""

DESCRIBE_GROUPS = f"""
SELECT segment, txn_type, count(*) AS txns, avg(amount) AS mean_amount,
       stddev_samp(amount) AS stddev_amount,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.99) AS p99,
       nullif(corr(amount, opening_balance), 'nan') AS balance_corr
FROM ({APPROVED_TXNS}) LEFT JOIN accounts USING (account_id) GROUP BY segment, txn_type
"""

PIVOT_TABLE = f"""
SELECT account_id, month,
       coalesce(sum(amount) FILTER (txn_type = 'PAYMENT'), 0)::DECIMAL(28,2) AS payments,
       coalesce(sum(amount) FILTER (txn_type = 'WITHDRAWAL'), 0)::DECIMAL(28,2) AS withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'DEPOSIT'), 0)::DECIMAL(28,2) AS deposits,
       coalesce(sum(amount) FILTER (txn_type = 'TRANSFER'), 0)::DECIMAL(28,2) AS transfers,
       coalesce(sum(amount) FILTER (txn_type = 'FEE'), 0)::DECIMAL(28,2) AS fees,
       (sum(amount) - payments - withdrawals - deposits - transfers - fees)::DECIMAL(28,2)
           AS other_types
FROM ({APPROVED_TXNS}) WHERE account_id IS NOT NULL GROUP BY account_id, month
"""

UNPIVOT_TABLE = f"""
SELECT account_id, txn_date, unnest(['credit', 'debit']) AS side,
       unnest([coalesce(sum(amount) FILTER (txn_type = 'DEPOSIT'), 0),
               coalesce(sum(amount) FILTER (txn_type <> 'DEPOSIT'), 0)])::DECIMAL(28,2) AS amount
FROM ({APPROVED_TXNS}) WHERE account_id IS NOT NULL AND txn_type IS NOT NULL GROUP BY account_id, txn_date
"""

RESAMPLE = f"""
WITH active AS (
    SELECT terminal_id, txn_date, count(*) AS txns, sum(amount) AS turnover,
           last(amount ORDER BY txn_ts, txn_id) AS last_amount
    FROM ({APPROVED_TXNS}) WHERE terminal_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT terminal_id,
           unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date
    FROM active GROUP BY terminal_id
)
SELECT terminal_id, txn_date, coalesce(txns, 0) AS txns,
       coalesce(turnover, 0)::DECIMAL(28,2) AS turnover,
       last_value(last_amount IGNORE NULLS) OVER (PARTITION BY terminal_id ORDER BY txn_date)
           AS last_amount
FROM grid LEFT JOIN active USING (terminal_id, txn_date)
"""

COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT account_id, date_trunc('month', opened_on)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM accounts
)
SELECT cohort, month, cohort_size, count(DISTINCT account_id) AS active_accounts,
       active_accounts / cohort_size AS active_share
FROM ({TXNS}) JOIN members USING (account_id)
WHERE status = 'APPROVED' GROUP BY cohort, month, cohort_size
"""

BRANCH_ROLLUP = f"""
WITH RECURSIVE subtree(top, branch_id) AS (
    SELECT branch_id, branch_id FROM branches
    UNION
    SELECT top, b.branch_id FROM subtree s JOIN branches b ON b.parent_id = s.branch_id
)
SELECT top AS branch_id, count(DISTINCT subtree.branch_id) AS branch_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS turnover
FROM subtree LEFT JOIN accounts USING (branch_id) LEFT JOIN ({APPROVED_TXNS}) USING (account_id)
GROUP BY top
"""
