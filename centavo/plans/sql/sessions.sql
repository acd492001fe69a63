-- The sessions of a relation named attempts.
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS attempts
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY timestamp) AS session
    FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause FROM attempts)
)
GROUP BY user_id, session
