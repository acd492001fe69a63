WITH ingested AS (FROM @staged_outcomes), judged_again AS (
    SELECT
        *,
        CASE
            WHEN rejection_type IN ('null_field', 'invalid_transaction_id') THEN rejection_type
            WHEN isnan(amount) OR abs(amount) < 0.01 OR abs(amount) > 5000 THEN 'amount_out_of_range'
            WHEN category NOT IN @known_categories THEN 'invalid_category'
            WHEN country_code NOT IN @known_countries THEN 'invalid_country'
            WHEN timestamp > TIMESTAMP '2026-03-01 01:00:00' THEN 'future_timestamp'
        END AS new_type
    FROM ingested WHERE outcome = 'rejected'
), stored AS (
    SELECT transaction_id FROM txn_history UNION ALL SELECT transaction_id FROM ingested WHERE outcome = 'inserted'
)
SELECT
    row_id,
    batch_id,
    rejection_type AS old_type,
    new_type,
    CASE
        WHEN new_type IS NOT NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY new_type, transaction_id ORDER BY received_at, row_id) = 1
            AND transaction_id NOT IN (FROM stored) THEN 'inserted'
        ELSE 'duplicate'
    END AS outcome
FROM judged_again
