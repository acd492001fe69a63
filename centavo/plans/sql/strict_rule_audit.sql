WITH audited AS MATERIALIZED (
    SELECT list_filter([
        CASE WHEN rejection_type = 'null_field' THEN 'null_field' END,
        CASE WHEN lower(transaction_id) NOT SIMILAR TO '[\da-f]{8}-[\da-f]{4}-4[\da-f]{3}-[89ab][\da-f]{3}-[\da-f]{12}'
            THEN 'invalid_transaction_id' END,
        CASE WHEN amount NOT BETWEEN 0.01 AND 5000 THEN 'amount_out_of_range' END,
        CASE WHEN category NOT IN @known_categories THEN 'invalid_category' END,
        CASE WHEN country_code NOT IN @known_countries THEN 'invalid_country' END,
        CASE WHEN timestamp > received_at + INTERVAL 1 HOUR THEN 'future_timestamp' END,
        CASE WHEN status NOT IN ('completed', 'failed', 'pending') THEN 'invalid_status' END,
        CASE WHEN user_id NOT BETWEEN 1 AND 50000 THEN 'user_out_of_range' END,
        CASE WHEN merchant_id NOT BETWEEN 1 AND 10000 THEN 'merchant_out_of_range' END
    ], lambda name: name IS NOT NULL) AS failed
    FROM @staged_outcomes
    WHERE error_fields IS NULL
)
SELECT
    rule_name,
    (SELECT count(*) FROM audited WHERE list_contains(failed, rule_name)) AS failing_rows,
    (SELECT count(*) FROM audited WHERE failed = [rule_name]) AS only_this_rule
FROM unnest([
    'null_field', 'invalid_transaction_id', 'amount_out_of_range', 'invalid_category', 'invalid_country',
    'future_timestamp', 'invalid_status', 'user_out_of_range', 'merchant_out_of_range'
]) AS rules (rule_name)
