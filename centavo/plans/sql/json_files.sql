-- Each batch file with its array's items, and whether they are all objects.
SELECT
    file_id,
    received_at,
    json_extract(document, '$[*]') AS items,
    coalesce(
        json_type(document) = 'ARRAY' AND len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items),
        false
    ) AS readable
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM json_batches)
