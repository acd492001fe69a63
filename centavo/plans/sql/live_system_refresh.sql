WITH offered AS @uploaded_rows, arrivals AS (
    SELECT received_at, 1 AS channel, batch_id, row_id, transaction_id, amount, category, country_code
    FROM @judged_rows WHERE is_valid
    UNION ALL
    SELECT
        received_at, 2, request_id, position,
        entry.transaction_id, entry.amount, entry.category, upper(entry.country_code)
    FROM @admitted_entries
), stored AS (
    SELECT amount, category, country_code FROM txn_history
    UNION ALL
    SELECT amount, category, country_code FROM arrivals ANTI JOIN txn_history USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, channel, batch_id, row_id) = 1
), totals AS (
    SELECT country_code, category, count(*) AS total_transactions, sum(amount::DECIMAL(38, 2)) AS total
    FROM stored
    GROUP BY GROUPING SETS ((), (country_code), (category))
)
SELECT
    CASE WHEN country_code IS NOT NULL THEN 'country' WHEN category IS NOT NULL THEN 'category' ELSE 'all' END AS scope,
    coalesce(country_code, category, 'all') AS scope_value,
    total_transactions,
    total::DOUBLE AS total_amount,
    sign(total) * ((abs(total * 20000)::HUGEINT + total_transactions) // nullif(2 * total_transactions, 0)) / 10000
        AS avg_amount
FROM totals
