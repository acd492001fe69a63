SELECT 'year' AS unit, strftime(timestamp, '%Y') AS period, count(*) AS tx_count FROM txn_history GROUP BY 2
UNION ALL
SELECT 'month', strftime(timestamp, '%Y-%m'), count(*) FROM txn_history GROUP BY 2
UNION ALL
SELECT 'day', strftime(timestamp, '%Y-%m-%d'), count(*) FROM txn_history GROUP BY 2
