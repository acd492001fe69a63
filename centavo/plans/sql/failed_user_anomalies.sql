SELECT user_id, count(*) AS failed_count, 30 AS window_days, 5 AS threshold
FROM txn_history
WHERE status = 'failed' AND timestamp >= TIMESTAMP '2025-12-02'
GROUP BY user_id
HAVING count(*) > 5
ORDER BY failed_count DESC, user_id
