WITH admitted AS (
    SELECT
        request_id,
        row_number() OVER (PARTITION BY entry.transaction_id ORDER BY received_at, request_id, position) = 1
            AND entry.transaction_id NOT IN (SELECT transaction_id FROM txn_history) AS is_new
    FROM @admitted_entries
)
SELECT
    request_id,
    CASE WHEN received NOT BETWEEN 1 AND 500 THEN 'bad_size' WHEN count(is_new) = 0 THEN 'bad_entry' ELSE 'accepted' END
        AS verdict,
    received,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new) AS duplicates_skipped
FROM (SELECT request_id, coalesce(len(entries), 0) AS received FROM batch_requests)
LEFT JOIN admitted USING (request_id)
GROUP BY request_id, received
