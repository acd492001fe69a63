-- Normalises and judges the text rows of a relation named offered. Its other columns pass through.
WITH stripped AS (
    SELECT
        * EXCLUDE (transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status),
        regexp_replace(
            COLUMNS('^(transaction_id|timestamp|user_id|merchant_id|amount|category|country_code|status)$'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS "\1_text"
    FROM offered
), typed AS (
    SELECT
        *,
        nullif(transaction_id_text, '') AS transaction_id,
        CASE WHEN timestamp_text NOT LIKE '0000%' AND timestamp_text NOT SIMILAR TO '.* .*[Z.].*' AND regexp_full_match(
            timestamp_text, '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(Z|\.\d{1,6})?)?'
        ) THEN try_strptime(
            replace(regexp_extract(timestamp_text, '[^Z.]*'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']
        ) END AS timestamp,
        try_cast(regexp_extract(user_id_text, '^[+-]?\d+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(merchant_id_text, '^[+-]?\d+$') AS BIGINT) AS merchant_id,
        CASE WHEN regexp_full_match(amount_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
            THEN coalesce(try_cast(amount_text AS DECIMAL(18, 2))::DOUBLE, try_cast(amount_text AS DOUBLE))
        END AS amount,
        nullif(category_text, '') AS category,
        upper(nullif(country_code_text, '')) AS country_code,
        nullif(status_text, '') AS status
    FROM stripped
), checked AS (
    SELECT
        *,
        nullif(concat_ws(
            ',',
            CASE WHEN timestamp IS NULL AND timestamp_text IS NOT NULL THEN 'timestamp' END,
            CASE WHEN user_id IS NULL AND user_id_text != '' THEN 'user_id' END,
            CASE WHEN merchant_id IS NULL AND merchant_id_text != '' THEN 'merchant_id' END,
            CASE WHEN amount IS NULL AND amount_text IS NOT NULL THEN 'amount' END
        ), '') AS error_fields,
        CASE
            WHEN error_fields IS NOT NULL THEN NULL
            WHEN transaction_id IS NULL THEN ['null_field', 'transaction_id']
            WHEN timestamp IS NULL THEN ['null_field', 'timestamp']
            WHEN user_id IS NULL THEN ['null_field', 'user_id']
            WHEN merchant_id IS NULL THEN ['null_field', 'merchant_id']
            WHEN amount IS NULL THEN ['null_field', 'amount']
            WHEN category IS NULL THEN ['null_field', 'category']
            WHEN country_code IS NULL THEN ['null_field', 'country_code']
            WHEN status IS NULL THEN ['null_field', 'status']
            WHEN NOT regexp_full_match(
                transaction_id, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'
            ) THEN ['invalid_transaction_id', 'transaction_id']
            WHEN isnan(amount) OR amount < 0.01 OR amount > 5000 THEN ['amount_out_of_range', 'amount']
            WHEN category NOT IN @known_categories THEN ['invalid_category', 'category']
            WHEN country_code NOT IN @known_countries THEN ['invalid_country', 'country_code']
            WHEN timestamp > received_at + INTERVAL 1 HOUR THEN ['future_timestamp', 'timestamp']
        END AS broken
    FROM typed
)
SELECT *, broken[1] AS rejection_type, broken[2] AS failed_field, error_fields IS NULL AND broken IS NULL AS is_valid
FROM checked
