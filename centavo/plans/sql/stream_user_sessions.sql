WITH attempts AS (FROM (SELECT DISTINCT user_id, transaction_id, timestamp FROM txn_feed) WHERE COLUMNS(*) IS NOT NULL)
FROM @sessions
