-- The stripped names in the header of each upload.
SELECT
    upload_id,
    list_transform(cells, lambda name: regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
        AS names
FROM @upload_lines
WHERE line_no = 1
