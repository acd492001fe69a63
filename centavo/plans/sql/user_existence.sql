SELECT user_id, count(*) AS requests, user_id IN (SELECT user_id FROM txn_history) AS user_exists
FROM lookup_requests
WHERE user_id IS NOT NULL
GROUP BY user_id
