SELECT country_code, user_id, count(*) AS tx_count
FROM txn_history
GROUP BY country_code, user_id
HAVING count(*) > 2
