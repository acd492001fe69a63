SELECT
    batch_id,
    min(received_at) AS received_at,
    count(*) AS rows_in,
    count(error_fields) AS parse_errors,
    count(*) - count(error_fields) AS extracted,
    count(rejection_type) AS rejected,
    count(*) FILTER (is_valid) AS valid,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (rejection_type = 'null_field') AS null_field,
    count(*) FILTER (rejection_type = 'invalid_transaction_id') AS invalid_transaction_id,
    count(*) FILTER (rejection_type = 'amount_out_of_range') AS amount_out_of_range,
    count(*) FILTER (rejection_type = 'invalid_category') AS invalid_category,
    count(*) FILTER (rejection_type = 'invalid_country') AS invalid_country,
    count(*) FILTER (rejection_type = 'future_timestamp') AS future_timestamp
FROM @staged_outcomes
GROUP BY batch_id
