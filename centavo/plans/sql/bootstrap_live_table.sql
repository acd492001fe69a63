SELECT unnest([1, 2]) AS attempt, unnest([true, false]) AS copied, rows_in_table, total_amount
FROM (
    SELECT count(*) AS rows_in_table, coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total_amount FROM txn_history
)
