WITH files AS (SELECT upload_id AS batch_id, verdict FROM @csv_structure_gate), offered AS @uploaded_rows
SELECT batch_id AS upload_id, verdict, counts.* EXCLUDE (batch_id)
FROM files
JOIN @file_counts AS counts USING (batch_id)
