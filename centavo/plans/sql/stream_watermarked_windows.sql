SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (is_kept) AS kept_messages,
    count(*) FILTER (NOT is_kept) AS dropped_messages,
    count(DISTINCT transaction_id) FILTER (is_kept) AS tx_count,
    count(DISTINCT transaction_id) FILTER (is_kept AND status = 'failed') AS failed_count
FROM (
    SELECT DISTINCT
        message_id,
        transaction_id,
        status,
        date_trunc('hour', timestamp) AS window_start,
        received_at < window_start + INTERVAL 2 HOUR AS is_kept
    FROM txn_feed
    WHERE transaction_id IS NOT NULL AND timestamp <= received_at + INTERVAL 1 HOUR
)
GROUP BY window_start
