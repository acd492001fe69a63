WITH offered AS @uploaded_rows
SELECT batch_id AS upload_id, rejection_type, count(*) AS rejected_rows
FROM @judged_rows
WHERE rejection_type IS NOT NULL
GROUP BY batch_id, rejection_type
