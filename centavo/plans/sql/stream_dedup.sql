SELECT transaction_id, * EXCLUDE (transaction_id)
FROM txn_feed
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
