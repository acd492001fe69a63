SELECT *, coalesce(2 * rows_added < expected_rows, false) AS stalled
FROM (
    SELECT
        *,
        (sum(rows_added) OVER (ORDER BY day))::BIGINT AS rows_total,
        CASE WHEN row_number() OVER (ORDER BY day) > 7
            THEN avg(rows_added) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS expected_rows
    FROM (
        SELECT day, count(transaction_id) AS rows_added
        FROM @history_days LEFT JOIN txn_history ON timestamp::DATE = day
        GROUP BY day
    )
)
