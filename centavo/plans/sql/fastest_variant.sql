SELECT
    suite_id,
    task,
    n_rows,
    count(*) AS variants,
    first(variant_name ORDER BY seconds, variant_name) AS fastest,
    min(seconds) AS fastest_s,
    first(variant_name ORDER BY seconds DESC, variant_name) AS slowest,
    max(seconds) AS slowest_s,
    CASE WHEN fastest_s > 0 THEN slowest_s / fastest_s ELSE 0 END AS speedup
FROM (
    SELECT *, sign(total) * ((floor(abs(total) * 20000)::HUGEINT + timings) // (2 * timings)) / 10000 AS seconds
    FROM (
        SELECT suite_id, task, n_rows, variant_name, sum(elapsed_s::DECIMAL(28, 12)) AS total, count(*) AS timings
        FROM bench_timings
        WHERE elapsed_s IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY suite_id, task, n_rows
