SELECT
    day,
    count(in_history) AS history_rows,
    count(in_mirror) AS mirror_rows,
    coalesce(sum(in_history::DECIMAL(38, 2)), 0)::DOUBLE AS history_amount,
    coalesce(sum(in_mirror::DECIMAL(38, 2)), 0)::DOUBLE AS mirror_amount,
    history_rows = mirror_rows AND history_amount = mirror_amount AS reconciled
FROM (
    SELECT strftime(timestamp, '%Y-%m-%d') AS day, amount AS in_history, NULL AS in_mirror FROM txn_history
    UNION ALL
    SELECT left(timestamp, 10), NULL, amount FROM txn_mirror
)
GROUP BY day
