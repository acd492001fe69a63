SELECT category, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM txn_history
GROUP BY category
ORDER BY category
