SELECT
    suite_id,
    task,
    variant_name,
    avg(elapsed_s) FILTER (n_rows = 100000) AS small_s,
    avg(elapsed_s) FILTER (n_rows = 1000000) AS large_s,
    large_s / nullif(small_s, 0) AS time_growth,
    avg(size_bytes) FILTER (n_rows = 1000000) / nullif(avg(size_bytes) FILTER (n_rows = 100000), 0) AS size_growth
FROM bench_timings
GROUP BY suite_id, task, variant_name
