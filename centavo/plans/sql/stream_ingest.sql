SELECT row_id, batch_id, outcome, rejection_type
FROM @staged_outcomes
