WITH outcomes AS MATERIALIZED @staged_outcomes, kept AS (
    SELECT NULL::BIGINT AS row_id, * FROM txn_history
    UNION ALL
    SELECT row_id, transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status
    FROM outcomes WHERE outcome = 'inserted'
)
SELECT
    skipped.row_id,
    transaction_id,
    kept.row_id AS kept_row_id,
    concat_ws(
        ',',
        CASE WHEN skipped.timestamp != kept.timestamp THEN 'timestamp' END,
        CASE WHEN skipped.user_id != kept.user_id THEN 'user_id' END,
        CASE WHEN skipped.merchant_id != kept.merchant_id THEN 'merchant_id' END,
        CASE WHEN round(skipped.amount, 2) != round(kept.amount, 2) THEN 'amount' END,
        CASE WHEN skipped.category != kept.category THEN 'category' END,
        CASE WHEN skipped.country_code != kept.country_code THEN 'country_code' END,
        CASE WHEN skipped.status != kept.status THEN 'status' END
    ) AS changed_fields
FROM outcomes AS skipped
JOIN kept USING (transaction_id)
WHERE outcome = 'duplicate' AND changed_fields != ''
