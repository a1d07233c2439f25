"""DuckDB reference SQL for the queries in `windows`."""

from ledgerhouse.plans.shared_sql import TXNS

APPROVED_ACCOUNT_TXNS = f"""
SELECT * FROM ({TXNS}) WHERE status = 'APPROVED' AND amount IS NOT NULL AND account_id IS NOT NULL
"""

WINDOW_RANKING = """
SELECT account_id, segment, row_number() OVER untied AS row_no, rank() OVER tied AS rank_no,
       dense_rank() OVER tied AS dense_rank_no, (ntile(4) OVER untied)::INT AS quartile,
       percent_rank() OVER tied AS relative_rank, cume_dist() OVER tied AS cumulative_share
FROM accounts
WINDOW tied AS (PARTITION BY segment ORDER BY opening_balance DESC NULLS LAST),
    untied AS (PARTITION BY segment ORDER BY opening_balance DESC NULLS LAST, account_id)
"""

WINDOW_OFFSETS = f"""
SELECT txn_id, account_id, amount, lag(amount) OVER w AS prev_amount,
       lead(amount) OVER w AS next_amount, first_value(amount) OVER w AS first_amount,
       last_value(amount) OVER w AS last_amount, nth_value(amount, 3) OVER w AS third_amount
FROM ({TXNS}) WHERE account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

WINDOW_FRAMES = f"""
SELECT txn_id, account_id, (sum(amount) OVER w)::DECIMAL(28,2) AS running_total,
       avg(amount) OVER (w ROWS 4 PRECEDING) AS moving_mean,
       (sum(amount) OVER (PARTITION BY account_id ORDER BY txn_ts
                          RANGE INTERVAL 24 HOURS PRECEDING))::DECIMAL(28,2) AS total_24h,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY account_id), 0) AS share_of_total
FROM ({APPROVED_ACCOUNT_TXNS}) WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id)
"""

APPLY_PER_GROUP = f"""
WITH centred AS (
    SELECT txn_id, account_id, amount,
           (amount - median(amount::DECIMAL(24,3)) OVER (PARTITION BY account_id))::DOUBLE AS x
    FROM ({APPROVED_ACCOUNT_TXNS})
)
SELECT txn_id, account_id, amount,
       (x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0) AS z_score,
       x / nullif(median(abs(x)) OVER w, 0) AS robust_score
FROM centred WINDOW w AS (PARTITION BY account_id)
"""
