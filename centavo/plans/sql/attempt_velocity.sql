SELECT
    user_id,
    max(attempts) AS peak_attempts,
    first(timestamp ORDER BY attempts DESC, timestamp) AS peak_at,
    count(*) AS fast_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY timestamp RANGE INTERVAL 10 MINUTE PRECEDING) AS attempts
    FROM txn_history
)
WHERE attempts > 5
GROUP BY user_id
