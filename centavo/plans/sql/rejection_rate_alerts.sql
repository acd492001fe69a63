SELECT
    *,
    rejected / rows_in AS rejection_rate,
    sum(rejected) OVER week_before / sum(rows_in) OVER week_before AS baseline_rate,
    coalesce(rejected * sum(rows_in) OVER week_before > 2 * rows_in * sum(rejected) OVER week_before, false) AS alert
FROM (
    SELECT
        received_at::DATE AS day, count(*) AS rows_in, count(error_fields) AS parse_errors,
        count(rejection_type) AS rejected
    FROM @staged_outcomes
    GROUP BY day
)
WINDOW week_before AS (ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
