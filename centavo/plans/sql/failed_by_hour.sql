SELECT hours.hour::INTEGER AS hour, count(transaction_id) AS failed_count
FROM range(24) AS hours (hour)
LEFT JOIN txn_history ON hour(timestamp) = hours.hour AND status = 'failed'
GROUP BY hours.hour
ORDER BY hours.hour
