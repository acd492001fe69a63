-- Ingest counts for each batch_id of a relation named files, whose rows are in a relation named offered.
SELECT
    batch_id,
    count(row_id) AS rows_in,
    count(error_fields) AS parse_errors,
    count(row_id) - count(error_fields) AS extracted,
    count(rejection_type) AS rejected,
    count(*) FILTER (is_valid) AS valid,
    count(*) FILTER (is_valid AND is_new) AS inserted,
    count(*) FILTER (is_valid AND NOT is_new) AS duplicates
FROM files
LEFT JOIN (
    SELECT
        *,
        row_number() OVER (PARTITION BY is_valid, transaction_id ORDER BY received_at, batch_id, row_id) = 1
            AND transaction_id NOT IN (SELECT transaction_id FROM txn_history) AS is_new
    FROM @judged_rows
) USING (batch_id)
GROUP BY batch_id
