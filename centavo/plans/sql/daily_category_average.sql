SELECT strftime(timestamp, '%Y-%m-%d') AS day, category, avg(amount) AS avg_amount
FROM txn_history
GROUP BY ALL
ORDER BY day, category
