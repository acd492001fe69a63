SELECT user_id, sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount, count(*) AS tx_count
FROM txn_history
WHERE timestamp >= (SELECT max(timestamp) - INTERVAL 30 DAY FROM txn_history)
GROUP BY user_id
