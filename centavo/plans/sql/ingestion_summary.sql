SELECT
    count(*) AS total_rows,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT merchant_id) AS unique_merchants,
    count(DISTINCT country_code) AS unique_countries,
    min(timestamp) AS earliest_ts,
    max(timestamp) AS latest_ts,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
    sign(total_amount) * ((abs(sum(amount::DECIMAL(38, 2)) * 20000)::HUGEINT + count(*)) // nullif(2 * count(*), 0))
        / 10000 AS avg_amount,
    count(*) FILTER (status = 'completed') AS completed_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (status = 'pending') AS pending_count
FROM txn_history
