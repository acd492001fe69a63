SELECT 'txn_history' AS dataset, * FROM (WITH payments AS (FROM txn_history) FROM @dataset_checks)
UNION ALL
SELECT 'txn_feed', * FROM (WITH payments AS (FROM txn_feed) FROM @dataset_checks)
