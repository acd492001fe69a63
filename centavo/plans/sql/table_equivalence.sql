WITH pairs AS MATERIALIZED @mirror_pairs
SELECT *, mismatches + only_in_history + only_in_mirror = 0 AS equivalent
FROM (
    SELECT
        column_name,
        (SELECT count(*) FROM pairs WHERE in_history AND in_mirror) AS paired_rows,
        (SELECT count(*) FROM pairs WHERE NOT in_mirror) AS only_in_history,
        (SELECT count(*) FROM pairs WHERE NOT in_history) AS only_in_mirror,
        (SELECT count(*) FROM pairs WHERE list_contains(changed, column_name)) AS mismatches,
        CASE WHEN column_name = 'amount' THEN (SELECT max(distance) FROM pairs) END AS max_abs_diff
    FROM unnest(['timestamp', 'user_id', 'merchant_id', 'amount', 'category', 'country_code', 'status'])
        AS fields (column_name)
)
