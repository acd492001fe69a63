SELECT
    * EXCLUDE (other_rows, other_failed),
    failed_count / tx_count AS failure_rate,
    other_failed / other_rows AS usual_rate
FROM (
    SELECT
        merchant_id,
        timestamp::DATE AS day,
        count(*) AS tx_count,
        count(*) FILTER (status = 'failed') AS failed_count,
        count(DISTINCT user_id) FILTER (status = 'failed') AS failed_users,
        sum(tx_count) OVER (PARTITION BY merchant_id) - tx_count AS other_rows,
        sum(failed_count) OVER (PARTITION BY merchant_id) - failed_count AS other_failed
    FROM txn_history
    GROUP BY merchant_id, day
)
WHERE failed_count > 5 AND other_rows > 0 AND failed_count * other_rows > 3 * other_failed * tx_count
