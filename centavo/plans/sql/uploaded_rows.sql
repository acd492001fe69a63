-- The records of the accepted uploads, with the time they were received.
SELECT upload_id AS batch_id, record_no AS row_id, received_at, records.* EXCLUDE (upload_id, record_no)
FROM @csv_upload_rows AS records
JOIN csv_uploads USING (upload_id)
