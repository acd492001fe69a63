-- The entries of the posted batches that are accepted.
FROM @request_entries
QUALIFY count(*) OVER (PARTITION BY request_id) <= 500 AND max(len(broken)) OVER (PARTITION BY request_id) = 0
