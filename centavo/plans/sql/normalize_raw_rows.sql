SELECT row_id, transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status, error_fields
FROM @staged_outcomes
