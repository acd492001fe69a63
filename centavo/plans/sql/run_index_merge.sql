SELECT
    line ->> 'run_id' AS run_id,
    CASE WHEN json_type(line, 'timestamp') = 'VARCHAR' THEN line ->> 'timestamp' ELSE '' END AS started,
    line_no,
    coalesce(
        nullif(try_cast(regexp_extract(line -> 'n_requests', '^-?\d+$') AS BIGINT), 0),
        try_cast(regexp_extract(line -> 'requests_per_endpoint', '^-?\d+$') AS BIGINT)
    ) AS n_requests
FROM (SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END AS line FROM run_index)
WHERE json_type(line, 'run_id') = 'VARCHAR' AND (line ->> 'run_id') IN (SELECT run_id FROM latency_samples)
QUALIFY row_number() OVER (PARTITION BY run_id, started ORDER BY line_no) = 1
