SELECT country_code, count(*) AS total
FROM txn_history
GROUP BY country_code
ORDER BY total DESC, country_code
