WITH offered AS @json_objects
SELECT
    batch_id AS file_id,
    row_id AS position,
    transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status, error_fields
FROM @judged_rows
