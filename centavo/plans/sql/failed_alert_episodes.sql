WITH flagged_days AS (
    SELECT user_id, day, count(*) AS failed_count
    FROM (SELECT user_id, timestamp::DATE + unnest(range(30))::INTEGER AS day FROM txn_history WHERE status = 'failed')
    WHERE day <= (SELECT max(timestamp)::DATE FROM txn_history)
    GROUP BY user_id, day
    HAVING count(*) > 5
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, max(failed_count) AS peak_failed
FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run FROM flagged_days)
GROUP BY user_id, run
