SELECT transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status
FROM @staged_outcomes
WHERE outcome = 'inserted'
