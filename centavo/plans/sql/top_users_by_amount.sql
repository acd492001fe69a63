SELECT
    user_id,
    (row_number() OVER (ORDER BY sum(amount::DECIMAL(38, 2)) DESC, user_id))::INTEGER AS position,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
    count(*) AS tx_count
FROM txn_history
GROUP BY user_id
QUALIFY position <= 10
