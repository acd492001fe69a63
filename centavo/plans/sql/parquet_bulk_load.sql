WITH appended AS (
    SELECT amount, false AS is_new FROM txn_mirror
    UNION ALL
    SELECT amount, true FROM txn_history ANTI JOIN txn_mirror USING (transaction_id)
)
SELECT
    'append' AS mode,
    (SELECT count(*) FROM txn_history) AS rows_in_source,
    0::BIGINT AS deleted,
    count(*) FILTER (is_new) AS inserted,
    (SELECT count(*) FROM txn_history SEMI JOIN txn_mirror USING (transaction_id)) AS skipped,
    count(*) AS rows_in_table,
    coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total_amount
FROM appended
UNION ALL
SELECT
    'clear', count(*), (SELECT count(*) FROM txn_mirror), count(*), 0, count(*),
    coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE
FROM txn_history
