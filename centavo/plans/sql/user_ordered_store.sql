SELECT user_id, count(*) AS tx_count, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM txn_history
GROUP BY user_id
