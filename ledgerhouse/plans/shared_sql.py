"""DuckDB SQL fragments shared by several reference queries.

These statements define the expected results and are not optimized for speed. Placeholders in braces
name the source relation and are filled in with `str.format`.
"""

LATEST_TXNS_TEMPLATE = """
SELECT *, txn_ts::DATE AS txn_date, date_trunc('month', txn_ts)::DATE AS month FROM {deliveries}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1
"""

TXNS = LATEST_TXNS_TEMPLATE.format(deliveries="bank_txns")

TXNS_LAST_NIGHT = LATEST_TXNS_TEMPLATE.format(
    deliveries="bank_txns WHERE received_at <= '2024-03-31'"
)

VERSION_KEY = """sha256(concat(
    length(account_id::VARCHAR), ':', account_id, length(changed_at::VARCHAR), ':', changed_at))"""

VERSIONS_TEMPLATE = f"""
WITH decided AS (
    SELECT account_id, changed_at, op = 'D' AS deleted, tier FROM {{changes}}
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY seq DESC) = 1
), effective AS (
    SELECT * FROM decided
    WINDOW w AS (PARTITION BY account_id ORDER BY changed_at)
    QUALIFY deleted OR lag(deleted, 1, true) OVER w OR tier IS DISTINCT FROM lag(tier) OVER w
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to
    FROM effective
)
SELECT {VERSION_KEY} AS account_sk,
       account_id, tier, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE NOT deleted
"""

VERSIONS = VERSIONS_TEMPLATE.format(changes="account_changes")

VERSIONS_LAST_NIGHT = VERSIONS_TEMPLATE.format(
    changes="account_changes WHERE received_at <= '2024-03-31'"
)

# Point-in-time join condition between transactions ``t`` and the versions with the given alias.
VALID_AT_TXN = """{v}.account_id = t.account_id AND {v}.valid_from <= t.txn_ts
    AND t.txn_ts < coalesce({v}.valid_to, 'infinity')"""

VERDICTS = """
SELECT txn_id, is_fraud FROM txn_reviews WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

HEADER = "'txn_id;txn_ts;account_id;terminal_id;txn_type;status;amount'"

CLEANSED_LINES = f"""
WITH fields AS (
    SELECT *, [nullif(trim(x, ' '), '') FOR x IN string_split(raw_line, ';')] AS f
    FROM txn_extracts WHERE raw_line <> {HEADER}
), parsed AS (
    SELECT *, replace(replace(f[7], ' ', ''), chr(160), '') AS compact,
           [CASE WHEN x SIMILAR TO '[0-9]{{1,18}}' THEN x::BIGINT END FOR x IN f] AS ids,
           CASE WHEN strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[2]
                     AND f[2] >= '0001' THEN f[2]::TIMESTAMP END AS ts,
           CASE WHEN compact SIMILAR TO '-?[0-9]{{1,16}}(,[0-9]{{1,2}})?'
                THEN replace(compact, ',', '.')::DECIMAL(18,2) END AS money
    FROM fields
), judged AS (
    SELECT *, CASE WHEN len(f) <> 7 THEN 'shape' ELSE nullif(concat_ws(',',
        CASE WHEN ids[1] IS NULL THEN 'txn_id' END,
        CASE WHEN ts IS NULL THEN 'txn_ts' END,
        CASE WHEN ids[3] IS NULL AND f[3] IS NOT NULL THEN 'account_id' END,
        CASE WHEN ids[4] IS NULL AND f[4] IS NOT NULL THEN 'terminal_id' END,
        CASE WHEN money IS NULL THEN 'amount' END), '') END AS reasons
    FROM parsed
)
SELECT file_date, file_name, line_no, ids[1] AS txn_id, ts AS txn_ts, ids[3] AS account_id,
       ids[4] AS terminal_id, upper(f[5]) AS txn_type, upper(f[6]) AS status,
       money AS amount, reasons
FROM judged WHERE reasons IS NULL
UNION ALL BY NAME
SELECT file_date, file_name, line_no, reasons FROM judged WHERE reasons IS NOT NULL
"""

EXTRACTED_TXNS = f"""
SELECT *, txn_ts::DATE AS txn_date FROM ({CLEANSED_LINES}) WHERE reasons IS NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id ORDER BY file_date DESC, file_name DESC, line_no DESC) = 1
"""
