SELECT *
FROM txn_history
WHERE transaction_id ILIKE '%4a%' AND (transaction_id LIKE '%17%' OR user_id::VARCHAR LIKE '%17%')
