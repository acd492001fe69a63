SELECT *, speedup IS NOT NULL AND row_number() OVER (ORDER BY speedup DESC NULLS LAST, endpoint) = 1 AS is_best
FROM (
    SELECT
        endpoint,
        avg(p50) FILTER (cache_state = 'cold') AS cold_p50,
        avg(p50) FILTER (cache_state = 'warm') AS warm_p50,
        CASE WHEN warm_p50 > 0 THEN cold_p50 / warm_p50 END AS speedup
    FROM @latency_run_percentiles
    GROUP BY endpoint
)
