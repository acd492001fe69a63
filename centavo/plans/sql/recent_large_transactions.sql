SELECT *
FROM txn_history
WHERE amount > 500
    AND country_code IN ('MX', 'CO')
    AND timestamp >= (SELECT max(timestamp) - INTERVAL 30 DAY FROM txn_history)
ORDER BY timestamp, transaction_id
