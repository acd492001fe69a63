SELECT
    received_at::DATE AS day,
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'early'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        ELSE 'older'
    END AS lateness,
    count(DISTINCT message_id) AS messages,
    count(*) - count(DISTINCT message_id) AS redeliveries
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM txn_feed)
GROUP BY day, lateness
