SELECT
    rejection_type,
    failed_field,
    count(*) AS rejected_rows,
    count(DISTINCT batch_id) AS batches,
    count(*) / sum(count(*)) OVER () AS share
FROM @staged_outcomes
WHERE outcome = 'rejected'
GROUP BY rejection_type, failed_field
