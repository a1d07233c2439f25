"""DuckDB reference SQL for the queries in `columns`."""

from ledgerhouse.plans.shared_sql import TXNS

CONDITIONAL_NULLS = """
SELECT account_id,
       CASE WHEN opening_balance IS NULL THEN 'unknown' WHEN opening_balance < 0 THEN 'negative'
            WHEN opening_balance = 0 THEN 'zero' WHEN opening_balance < 1000 THEN 'low'
            WHEN opening_balance < 10000 THEN 'middle' ELSE 'high' END AS balance_band,
       nullif(opening_balance, 0) AS nonzero_balance,
       coalesce(nullif(trim(segment, ' '), ''), 'UNKNOWN') AS segment,
       expires_at IS NOT NULL AS has_expiry,
       coalesce(expires_at::DATE, DATE '2099-12-31') AS expires_on
FROM accounts
"""

STRING_FUNCTIONS = r"""
WITH tidy AS (
    SELECT *,
           nullif(trim(regexp_replace(client_name, '[ \t\xA0]+', ' ', 'g'), ' '), '') AS clean_name,
           string_split(clean_name, ' ') AS words,
           nullif(regexp_replace(document_no, '[^0-9]', '', 'g'), '') AS document_digits
    FROM accounts
)
SELECT account_id, clean_name, upper(words[1]) AS surname,
       CASE WHEN clean_name IS NOT NULL
            THEN concat(upper(words[2][1]) || '.', upper(words[3][1]) || '.') END AS initials,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       lpad(right(document_digits, 4), 12, '*') AS masked_document
FROM tidy
"""

DATE_FUNCTIONS = """
SELECT account_id, year(opened_on)::INT AS year, quarter(opened_on)::INT AS quarter,
       week(opened_on)::INT AS iso_week, isodow(opened_on)::INT AS iso_weekday,
       date_trunc('month', opened_on)::DATE AS month_start, last_day(opened_on) AS month_end,
       (opened_on + INTERVAL 6 MONTHS)::DATE AS review_on,
       (DATE '2024-04-01' - opened_on)::INT AS age_days, strftime(opened_on, '%d.%m.%Y') AS label
FROM accounts
"""

MATH_FUNCTIONS = f"""
SELECT txn_id, round(amount::DECIMAL(20,2))::BIGINT AS rounded, floor(amount)::BIGINT AS floored,
       ceil(amount)::BIGINT AS ceiled,
       round(abs(amount)::DECIMAL(28,2) * 0.015, 2)::DECIMAL(18,2) AS fee,
       sqrt(abs(amount)) AS root, CASE WHEN amount > 0 THEN log10(amount) END AS magnitude,
       amount::DOUBLE / nullif(opening_balance, 0) AS balance_ratio
FROM ({TXNS}) LEFT JOIN accounts USING (account_id)
"""

# DuckDB's parser also accepts NaN and trailing commas, and this query checks for duplicate keys
# only at the top level and in `device`. The `unpack_props` tests cover those cases.
JSON_FUNCTIONS = f"""
WITH parsed AS (
    SELECT txn_id, CASE WHEN json_valid(props) THEN props::JSON END AS j FROM ({TXNS})
), objects AS (
    SELECT txn_id, CASE WHEN json_type(j) = 'OBJECT'
        AND len(json_keys(j)) = list_unique(json_keys(j))
        AND len(json_keys(j, '$.device')) IS NOT DISTINCT FROM list_unique(json_keys(j, '$.device'))
        THEN j END AS j
    FROM parsed
)
SELECT txn_id, j IS NOT NULL AS is_valid,
       CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN j ->> '$.channel' END AS channel,
       CASE WHEN json_type(j, '$.pin_tries') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.pin_tries' AS BIGINT) END AS pin_tries,
       CASE WHEN json_type(j, '$.device.id') = 'VARCHAR' THEN j ->> '$.device.id' END AS device_id,
       CASE WHEN json_type(j, '$.device.known') = 'BOOLEAN'
            THEN (j ->> '$.device.known')::BOOLEAN END AS device_known,
       CASE WHEN json_type(j, '$.checks') = 'ARRAY'
            THEN json_array_length(j, '$.checks')::INT END AS check_count
FROM objects
"""
