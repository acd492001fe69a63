WITH logged AS (SELECT run_id, count(*) OVER () AS total_runs FROM @run_index_merge GROUP BY run_id)
SELECT
    endpoint,
    cache_state,
    total_runs,
    count(*) AS runs,
    avg(p50) AS avg_p50,
    avg(p99) AS avg_p99,
    min(p99) AS min_p99,
    max(p99) AS max_p99,
    count(*) FILTER (sla_status = 'PASS') AS passes,
    100 * passes / total_runs AS pass_pct,
    CASE WHEN passes = total_runs THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM @latency_run_percentiles
JOIN logged USING (run_id)
GROUP BY endpoint, cache_state, total_runs
