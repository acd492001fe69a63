SELECT
    date_trunc('hour', taken_at) AS hour_start,
    endpoint,
    cache_state,
    count(usable_ms) AS samples,
    count(*) - count(usable_ms) AS errors,
    count(*) FILTER (usable_ms > CASE WHEN cache_state = 'warm' THEN 20 ELSE 500 END) AS over_limit,
    100 * over_limit > samples AS breach
FROM (SELECT *, CASE WHEN status_code = 200 THEN elapsed_ms END AS usable_ms FROM latency_samples)
GROUP BY hour_start, endpoint, cache_state
