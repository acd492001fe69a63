SELECT
    merchant_id,
    (row_number() OVER (ORDER BY sum(amount::DECIMAL(38, 2)) DESC, merchant_id))::INTEGER AS position,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
    count(*) AS transaction_count
FROM txn_history
GROUP BY merchant_id
QUALIFY position <= 10
