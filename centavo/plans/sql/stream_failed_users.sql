SELECT
    window_start,
    window_start + INTERVAL 30 DAY AS window_end,
    user_id,
    count(DISTINCT transaction_id) AS failed_count
FROM (
    SELECT user_id, transaction_id, (timestamp::DATE - unnest(range(30))::INTEGER)::TIMESTAMP AS window_start
    FROM txn_feed
    WHERE status = 'failed' AND timestamp IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY window_start, user_id
HAVING failed_count > 5
