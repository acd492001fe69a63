SELECT date_trunc('hour', timestamp) AS hour_start, count(DISTINCT transaction_id) AS failed_count
FROM txn_feed
WHERE status = 'failed' AND transaction_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY hour_start
