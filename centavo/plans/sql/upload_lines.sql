-- One row per non-empty line of every readable upload, with its values. Line 1 is the header.
SELECT
    upload_id,
    line_no,
    list_transform(
        regexp_extract_all(',' || line, ',(("([^"]|"")*"?)?[^,]*)', 1),
        lambda written: CASE WHEN NOT starts_with(written, '"') THEN written ELSE
            replace(regexp_extract(written, '^"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(written, '^"([^"]|"")*"?', '')
        END
    ) AS cells
FROM (
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT upload_id, regexp_extract_all(
            try(decode(content)), '(("([^"]|"")*"?)?[^,\n]*?(,("([^"]|"")*"?)?[^,\n]*?)*)(\r?\n|\z)', 1
        ) AS lines
        FROM csv_uploads
    )
)
WHERE line != ''
