SELECT
    lookup_id,
    CASE WHEN user_id IS NULL THEN 'invalid' WHEN transaction_count IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
    user_id, total_amount, transaction_count, top_category, top_country
FROM lookup_requests
LEFT JOIN @user_stats USING (user_id)
WHERE kind = 'stats'
