SELECT
    transaction_id,
    CASE WHEN NOT in_mirror THEN 'missing' WHEN NOT in_history THEN 'extra' ELSE 'changed' END AS difference,
    nullif(array_to_string(changed, ','), '') AS changed_fields
FROM @mirror_pairs
WHERE NOT in_mirror OR NOT in_history OR len(changed) > 0
