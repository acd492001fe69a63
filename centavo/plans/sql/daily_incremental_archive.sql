SELECT
    timestamp::DATE AS day,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT timestamp, false AS is_new FROM txn_history
    UNION ALL
    SELECT timestamp, true
    FROM (FROM txn_feed WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN txn_history USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
)
GROUP BY day
