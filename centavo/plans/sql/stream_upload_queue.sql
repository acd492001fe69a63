SELECT
    received_at::DATE AS day,
    count(*) AS files,
    count(*) FILTER (verdict != 'ok') AS refused_files,
    sum(rows_in)::BIGINT AS rows_in,
    sum(parse_errors)::BIGINT AS parse_errors,
    sum(rejected)::BIGINT AS rejected,
    sum(inserted)::BIGINT AS inserted,
    sum(duplicates)::BIGINT AS duplicates
FROM @csv_upload_ingest
JOIN csv_uploads USING (upload_id)
GROUP BY day
