-- Every day from the history's first to its last.
SELECT unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM txn_history
