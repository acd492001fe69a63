WITH files AS (
    SELECT
        *,
        try(decode(content)) AS text,
        list_filter(
            ['amount', 'category', 'country_code', 'merchant_id', 'status', 'timestamp', 'transaction_id', 'user_id'],
            lambda name: NOT list_contains(coalesce(names, []), name)
        ) AS missing
    FROM csv_uploads
    LEFT JOIN @upload_headers USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, count(*) AS records FROM @upload_lines WHERE line_no > 1 GROUP BY upload_id
    ) USING (upload_id)
)
SELECT
    upload_id,
    CASE
        WHEN file_name IS NULL OR NOT ends_with(lower(file_name), '.csv') THEN 'bad_extension'
        WHEN content IS NOT NULL AND text IS NULL THEN 'not_utf8'
        WHEN content IS NULL OR regexp_full_match(text, '[\t-\r\x{85}\p{Z}]*') THEN 'empty'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN records > 100000 THEN 'too_many_rows'
        WHEN records IS NULL THEN 'no_rows'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'missing_columns' THEN array_to_string(missing, ',') END AS missing_columns,
    CASE WHEN verdict = 'ok' THEN records END AS record_count
FROM files
