SELECT
    user_id,
    count(*) FILTER (is_recent) AS recent_count,
    count(*) FILTER (is_recent AND status = 'failed') AS recent_failed,
    count(*) FILTER (NOT is_recent) AS earlier_count,
    count(*) FILTER (NOT is_recent AND status = 'failed') AS earlier_failed,
    recent_failed / recent_count AS recent_rate,
    earlier_failed / earlier_count AS earlier_rate
FROM (SELECT *, timestamp >= TIMESTAMP '2025-12-02' AS is_recent FROM txn_history)
GROUP BY user_id
HAVING recent_failed >= 3 AND earlier_count >= 5 AND recent_failed * earlier_count > 2 * earlier_failed * recent_count
