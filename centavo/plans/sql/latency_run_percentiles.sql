SELECT
    run_id,
    endpoint,
    cache_state,
    count(usable_ms) AS samples,
    coalesce(quantile_cont(usable_ms, 0.5), 0) AS p50,
    coalesce(quantile_cont(usable_ms, 0.95), 0) AS p95,
    coalesce(quantile_cont(usable_ms, 0.99), 0) AS p99,
    coalesce(avg(usable_ms), 0) AS avg_ms,
    coalesce(min(usable_ms), 0) AS min_ms,
    coalesce(max(usable_ms), 0) AS max_ms,
    CASE WHEN cache_state = 'warm' THEN 20 ELSE 500 END AS sla_ms,
    CASE WHEN round(p99, 2) <= sla_ms THEN 'PASS' ELSE 'FAIL' END AS sla_status
FROM (SELECT *, CASE WHEN status_code = 200 THEN elapsed_ms END AS usable_ms FROM latency_samples)
GROUP BY run_id, endpoint, cache_state
