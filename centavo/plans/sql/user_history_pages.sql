SELECT
    transaction_id,
    user_id,
    (row_number() OVER newest_first - 1) // 20 + 1 AS page,
    ((row_number() OVER newest_first - 1) % 20 + 1)::INTEGER AS position,
    count(*) OVER (PARTITION BY user_id) AS total_count,
    timestamp, amount, category, status, merchant_id
FROM txn_history
WINDOW newest_first AS (PARTITION BY user_id ORDER BY timestamp DESC, transaction_id)
