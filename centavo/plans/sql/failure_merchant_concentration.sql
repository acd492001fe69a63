SELECT *, merchant_failed / failed_count AS share
FROM (
    SELECT
        user_id, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS failed_count,
        merchant_id, count(*) AS merchant_failed
    FROM txn_history
    WHERE status = 'failed'
    GROUP BY user_id, merchant_id
)
WHERE failed_count > 5 AND 2 * merchant_failed > failed_count
