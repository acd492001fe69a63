SELECT
    country_code,
    category,
    count(*) AS total_transactions,
    count(*) FILTER (is_new) AS new_transactions,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount
FROM (
    SELECT country_code, category, amount, false AS is_new FROM txn_history
    UNION ALL
    SELECT country_code, category, amount, true
    FROM (FROM txn_feed WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount)) ANTI JOIN txn_history USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
)
GROUP BY country_code, category
