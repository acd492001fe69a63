SELECT lookup_id, payment.transaction_id, user_id, timestamp, amount, category, status
FROM @dated_requests
JOIN txn_history AS payment USING (user_id)
WHERE kind = 'range' AND timestamp BETWEEN earliest AND latest
