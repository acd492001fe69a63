SELECT row_id, is_valid, rejection_type, failed_field
FROM @staged_outcomes
WHERE error_fields IS NULL
