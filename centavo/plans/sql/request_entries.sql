-- One row per entry of a posted batch, with the fields in which it breaks the admission rules.
SELECT
    *,
    list_filter([
        CASE WHEN length(entry.transaction_id) >= 10 THEN NULL ELSE 'transaction_id' END,
        CASE WHEN entry.timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN entry.user_id BETWEEN 1 AND 50000 THEN NULL ELSE 'user_id' END,
        CASE WHEN entry.merchant_id BETWEEN 1 AND 10000 THEN NULL ELSE 'merchant_id' END,
        CASE WHEN entry.amount > 0 AND entry.amount <= 5000 THEN NULL ELSE 'amount' END,
        CASE WHEN entry.category IN @known_categories THEN NULL ELSE 'category' END,
        CASE WHEN upper(entry.country_code) IN @known_countries THEN NULL ELSE 'country_code' END,
        CASE WHEN entry.status IN ('completed', 'failed', 'pending') THEN NULL ELSE 'status' END
    ], lambda field: field IS NOT NULL) AS broken
FROM (
    SELECT request_id, received_at, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry
    FROM batch_requests
)
