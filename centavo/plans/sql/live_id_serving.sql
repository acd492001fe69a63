WITH posted AS (
    SELECT request_id, unnest(entry)
    FROM @admitted_entries
    WHERE entry.transaction_id NOT IN (SELECT transaction_id FROM txn_history)
    QUALIFY row_number() OVER (PARTITION BY entry.transaction_id ORDER BY received_at, request_id, position) = 1
), live AS (
    SELECT 'history' AS origin, NULL AS request_id, * FROM txn_history
    UNION ALL
    SELECT 'posted', * REPLACE (date_trunc('second', timestamp) AS timestamp, upper(country_code) AS country_code)
    FROM posted
), ids AS (
    SELECT transaction_id FROM lookup_requests WHERE kind = 'transaction'
    UNION
    SELECT entry.transaction_id FROM @request_entries
)
SELECT transaction_id, coalesce(origin, 'absent') AS origin, live.* EXCLUDE (transaction_id, origin)
FROM ids LEFT JOIN live USING (transaction_id)
WHERE transaction_id IS NOT NULL
