WITH files AS (SELECT file_id AS batch_id, readable FROM @json_files), offered AS @json_objects
SELECT batch_id AS file_id, readable, counts.* EXCLUDE (batch_id)
FROM files
JOIN @file_counts AS counts USING (batch_id)
