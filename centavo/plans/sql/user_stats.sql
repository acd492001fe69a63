SELECT user_id, total_amount, transaction_count, top_category, top_country
FROM (
    SELECT user_id, sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount, count(*) AS transaction_count
    FROM txn_history GROUP BY user_id
)
JOIN (
    SELECT user_id, category AS top_category FROM txn_history GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
) USING (user_id)
JOIN (
    SELECT user_id, country_code AS top_country FROM txn_history GROUP BY user_id, country_code
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country_code) = 1
) USING (user_id)
