SELECT strftime(timestamp, '%Y-%m-%d') AS day, category, count(*) AS tx_count, avg(amount) AS avg_amount
FROM (SELECT DISTINCT transaction_id, timestamp, category, amount FROM txn_feed)
WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount)
GROUP BY day, category
