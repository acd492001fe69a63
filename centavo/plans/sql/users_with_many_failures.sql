SELECT user_id, count(*) AS failed_count
FROM txn_history
WHERE status = 'failed'
GROUP BY user_id
HAVING count(*) > 5
ORDER BY user_id
