WITH attempts AS (FROM txn_history)
FROM @sessions
