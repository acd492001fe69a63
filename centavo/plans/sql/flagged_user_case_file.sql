SELECT user_id, failed_count, transaction_count, total_amount, top_category, top_country, latest_ids
FROM @failed_user_anomalies
JOIN @user_stats USING (user_id)
JOIN (
    SELECT user_id, list(transaction_id ORDER BY position) AS latest_ids
    FROM @last_transactions_per_user GROUP BY user_id
) USING (user_id)
