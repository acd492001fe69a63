-- The staged rows, judged, with what an ingest into the history makes of each.
WITH offered AS (FROM raw_rows)
SELECT
    *,
    CASE
        WHEN error_fields IS NOT NULL THEN 'parse_error'
        WHEN NOT is_valid THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY is_valid, transaction_id ORDER BY received_at, row_id) = 1
            AND transaction_id NOT IN (SELECT transaction_id FROM txn_history) THEN 'inserted'
        ELSE 'duplicate'
    END AS outcome
FROM @judged_rows
