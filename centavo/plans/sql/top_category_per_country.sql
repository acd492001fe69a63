SELECT country_code, category, count(*) AS tx_count, avg(amount) AS avg_amount
FROM txn_history
GROUP BY country_code, category
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, category) = 1
ORDER BY country_code
