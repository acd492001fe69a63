SELECT
    received_at::DATE AS day,
    count(*) FILTER (outcome = 'inserted') AS loaded,
    sum((CASE WHEN outcome = 'inserted' THEN amount ELSE 0 END)::DECIMAL(38, 2))::DOUBLE AS loaded_amount,
    count(rejection_type) AS quarantined
FROM @staged_outcomes
GROUP BY day
