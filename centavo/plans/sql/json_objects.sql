-- The objects of the readable batch files as text rows, with epochs written as times.
SELECT
    file_id AS batch_id,
    row_id,
    received_at,
    item ->> 'transaction_id' AS transaction_id,
    CASE
        WHEN json_type(item, 'timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN item ->> 'timestamp'
        WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(seconds::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')
        ELSE item ->> 'timestamp'
    END AS timestamp,
    item ->> 'user_id' AS user_id,
    item ->> 'merchant_id' AS merchant_id,
    item ->> 'amount' AS amount,
    item ->> 'category' AS category,
    item ->> 'country_code' AS country_code,
    item ->> 'status' AS status
FROM (
    SELECT *, floor(try_cast(item ->> 'timestamp' AS DOUBLE)) AS seconds
    FROM (
        SELECT file_id, received_at, generate_subscripts(items, 1) AS row_id, unnest(items) AS item
        FROM @json_files WHERE readable
    )
)
