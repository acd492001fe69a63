WITH volumes AS (
    SELECT
        grid.country_code,
        day,
        dayofweek(day) AS weekday,
        day - (SELECT max(timestamp)::DATE FROM txn_history) AS day_no,
        count(transaction_id) AS actual_rows
    FROM (
        SELECT country_code, unnest((SELECT list(day) FROM @history_days)) AS day
        FROM (SELECT DISTINCT country_code FROM txn_history)
    ) AS grid
    LEFT JOIN txn_history AS payment ON payment.country_code = grid.country_code AND timestamp::DATE = day
    GROUP BY grid.country_code, day
), fits AS (
    SELECT
        country_code,
        weekday,
        avg(day_no) AS middle,
        avg(actual_rows) AS level,
        sum(regr_sxy(actual_rows, day_no)) OVER country / sum(regr_sxx(actual_rows, day_no)) OVER country AS slope,
        sum(count(*)) OVER country AS training_days
    FROM volumes
    WHERE day_no <= -28
    GROUP BY country_code, weekday
    WINDOW country AS (PARTITION BY country_code)
)
SELECT country_code, day, actual_rows, round(greatest(level + slope * (day_no - middle), 0), 6) AS expected_rows
FROM volumes
JOIN fits USING (country_code, weekday)
WHERE day_no > -28 AND training_days >= 14
