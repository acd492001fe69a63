SELECT
    transaction_id,
    rows_before // 50 + 1 AS page,
    (rows_before % 50 + 1)::INTEGER AS position,
    left(transaction_id, 12) || '...' AS short_id,
    user_id, amount, category, country_code, status, timestamp
FROM (
    SELECT *, row_number() OVER (ORDER BY timestamp DESC, transaction_id) - 1 AS rows_before
    FROM txn_history
    WHERE status = 'failed' AND country_code = 'MX'
)
