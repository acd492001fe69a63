SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, transaction_id))::INTEGER AS position,
    transaction_id, timestamp, amount, category, status
FROM txn_history
QUALIFY position <= 20
