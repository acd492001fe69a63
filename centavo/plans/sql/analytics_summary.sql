WITH totals AS (
    SELECT country_code, category, count(*) AS total_transactions, sum(amount::DECIMAL(38, 2)) AS total
    FROM txn_history
    GROUP BY GROUPING SETS ((), (country_code), (category))
), figures AS (
    SELECT
        *,
        total::DOUBLE AS total_amount,
        sign(total) * ((abs(total * 20000)::HUGEINT + total_transactions) // nullif(2 * total_transactions, 0)) / 10000
            AS avg_amount
    FROM totals
)
SELECT
    total_transactions,
    total_amount,
    avg_amount,
    (
        SELECT coalesce(
            list(
                struct_pack(country_code, total_transactions, total_amount) ORDER BY -total_transactions, country_code
            ), []
        )
        FROM figures WHERE country_code IS NOT NULL
    ) AS by_country,
    (
        SELECT coalesce(
            list(struct_pack(category, total_transactions, avg_amount) ORDER BY -total_transactions, category), []
        )
        FROM figures WHERE category IS NOT NULL
    ) AS by_category
FROM figures
WHERE country_code IS NULL AND category IS NULL
